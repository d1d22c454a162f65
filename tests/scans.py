"""What the file scans of an executed plan have read."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _iter_scan_nodes(node) -> Iterator:
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        yield from _iter_scan_nodes(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_scan_nodes(node.plan())
    elif name.startswith("Scan parquet"):
        yield node
    for place in range(children.size()):
        yield from _iter_scan_nodes(children.apply(place))


def count_scanned_rows(frame: DataFrame, folder: str) -> list[int]:
    """Run ``frame`` and give the rows read by each of its scans whose path contains ``folder``, fewest first."""
    frame.collect()
    scans = _iter_scan_nodes(frame._jdf.queryExecution().executedPlan())
    chosen = (
        scan
        for scan in scans
        if folder in scan.relation().location().rootPaths().toString()
    )
    return sorted(scan.metrics().apply("numOutputRows").value() for scan in chosen)
