-- The channel lookup, cleaned like the facts.
-- uses: spellings
SELECT (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM o.tipologia) AS tipologia,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM o.canal) AS canal,
       (SELECT cleaned FROM spellings WHERE raw IS NOT DISTINCT FROM o.sub_canal) AS sub_canal
FROM outlet_channels o
