"""Load pipeline: normalize the sheets, allocate purchases, build the fact table and reconcile it."""
