WITH lines AS (
    SELECT l_orderkey, l_linenumber,
           if(NOT isnan(l_extendedprice), l_extendedprice, 0) AS weight,
           if(NOT isnan(o_totalprice), o_totalprice, 0) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
),
shares AS (
    SELECT *, coalesce(weight / nullif(sum(weight) OVER (PARTITION BY l_orderkey), 0), 0) AS share FROM lines
)
SELECT l_orderkey, l_linenumber, share, share * amount + 0 AS allocated FROM shares
