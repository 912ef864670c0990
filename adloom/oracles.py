"""Reference SQL (DuckDB dialect) for results that plain SQL can state.

Each statement reads the raw report tables, registered as views under their
report names (``campaign_report``, ``keyword_report``, ``search_term_report``,
``product_report``), and returns the rows the job of the same name returns.
The tests run both and compare.  Rounded figures use ``printf('%.2f', x)``,
which rounds the exact binary value half-to-even like Python's format.
"""

from __future__ import annotations

MISSING = "('NA','N/A','n/a','NULL','null','NaN','nan','None','#N/A','<NA>')"


def _miss(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} IN {MISSING})"


def _text(c: str) -> str:
    return f"(CASE WHEN {_miss(c)} THEN '' ELSE {c} END)"


def _money(c: str, chars: str = "[$,]") -> str:
    cleaned = f"regexp_replace({c}, '{chars}', '', 'g')"
    return (f"(CASE WHEN {c} IS NOT NULL AND regexp_full_match({cleaned}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({cleaned} AS DOUBLE) + 0.0 ELSE 0.0 END)")


def _count(c: str) -> str:
    return f"CAST(trunc({_money(c)}) AS BIGINT)"


def _ratio(n: str, d: str) -> str:
    return f"(CASE WHEN {d} > 0 THEN CAST({n} AS DOUBLE) / {d} ELSE 0.0 END)"


def _r(x: str, digits: int) -> str:
    return f"(CAST(printf('%.{digits}f', {x}) AS DOUBLE) + 0.0)"


def _f(x: str, digits: int) -> str:
    return f"printf('%.{digits}f', {x})"


CAMPAIGNS_LOADED = f"""
c_raw AS (
  SELECT row_id, {_text('campaign_id')} AS cid, {_text('campaign_name')} AS cname, status, daily_budget,
         spend, impressions, clicks, conversions, revenue, roas FROM campaign_report),
c_loaded AS (
  SELECT row_id, CASE WHEN cid <> '' THEN cid ELSE cname END AS campaign_id,
         CASE WHEN cname <> '' THEN cname ELSE cid END AS campaign_name,
         {_text('status')} AS status, {_money('daily_budget')} AS daily_budget, {_money('spend')} AS total_spend,
         {_count('impressions')} AS impressions, {_count('clicks')} AS clicks, {_count('conversions')} AS conversions,
         {_money('revenue')} AS revenue, {_money('roas')} AS roas0
  FROM c_raw WHERE cid <> '' OR cname <> ''),
c_typed AS (
  SELECT row_id, campaign_id, campaign_name, status, daily_budget, total_spend, impressions, clicks, conversions,
         revenue, CASE WHEN roas0 = 0 AND total_spend > 0 AND revenue > 0 THEN revenue / total_spend ELSE roas0 END AS roas
  FROM c_loaded),
c_marked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY row_id) > 1 AS rep,
         row_number() OVER (ORDER BY row_id) - 1 AS p FROM c_typed),
campaigns AS (
  SELECT row_id, CASE WHEN rep THEN campaign_id || '_' || CAST(p AS VARCHAR) ELSE campaign_id END AS campaign_id,
         campaign_name, status, daily_budget, total_spend, impressions, least(clicks, impressions) AS clicks,
         least(conversions, least(clicks, impressions)) AS conversions, revenue, roas FROM c_marked)"""

KEYWORDS = f"""
keywords AS (
  SELECT row_id, keyword_id, keyword_text, lower({_text('match_type')}) AS match_type,
         {_text('campaign_id')} AS campaign_id, {_money('current_bid')} AS current_bid,
         {_count('impressions')} AS impressions, {_count('clicks')} AS clicks, {_count('conversions')} AS conversions,
         {_money('spend')} AS spend, {_money('revenue')} AS revenue
  FROM keyword_report
  WHERE NOT {_miss('keyword_text')} AND lower(keyword_text) NOT IN ('', 'nan', 'none')),
kwm AS (
  SELECT *, {_ratio('revenue', 'spend')} AS roas, {_ratio('clicks', 'impressions')} * 100.0 AS ctr,
         {_ratio('conversions', 'clicks')} * 100.0 AS conversion_rate FROM keywords)"""

TERMS = f"""
st_lines AS (SELECT DISTINCT ON (row_id) * FROM search_term_report ORDER BY row_id),
terms_typed AS (
  SELECT row_id, search_term,
         CASE WHEN {_miss('keyword_id')} OR regexp_full_match(keyword_id, '[\\s\\x{{a0}}]*') THEN NULL ELSE keyword_id END AS keyword_id,
         {_text('campaign_id')} AS campaign_id, {_count('impressions')} AS impressions0, {_count('clicks')} AS clicks,
         {_count('conversions')} AS conversions, {_money('spend')} AS spend, {_money('revenue')} AS revenue,
         {_money('supplier_share', '[%,]')} AS share0, report_date, loaded_at
  FROM st_lines
  WHERE NOT {_miss('search_term')} AND lower(search_term) NOT IN ('', 'nan', 'none', 'null')),
terms AS (
  SELECT row_id, search_term, keyword_id, campaign_id,
         CASE WHEN clicks > 0 AND impressions0 = 0 THEN clicks * 10 ELSE impressions0 END AS impressions,
         clicks, conversions, spend, revenue, least(share0, 100.0) AS supplier_share, report_date, loaded_at,
         impressions0, share0 FROM terms_typed),
tm AS (
  SELECT *, {_ratio('revenue', 'spend')} AS roas, {_ratio('clicks', 'impressions')} * 100.0 AS ctr FROM terms)"""

PRODUCTS = f"""
p_typed AS (
  SELECT row_id, {_text('sku')} AS sku, {_text('product_name')} AS product_name,
         {_money('wholesale_cost')} AS wholesale_cost, {_money('retail_price')} AS retail_price,
         {_count('impressions')} AS impressions, {_count('clicks')} AS clicks, {_count('conversions')} AS conversions,
         {_money('spend')} AS spend, {_money('revenue')} AS revenue,
         CASE WHEN NOT {_miss('inventory_level')}
              AND regexp_full_match(regexp_replace(inventory_level, '[$,]', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trunc(CAST(regexp_replace(inventory_level, '[$,]', '', 'g') AS DOUBLE)) AS BIGINT) END AS inventory_level
  FROM product_report),
p_marked AS (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY row_id) > 1 AS rep,
         row_number() OVER (ORDER BY row_id) - 1 AS p,
         wholesale_cost >= retail_price AND retail_price > 0 AS below FROM p_typed),
products AS (
  SELECT row_id, CASE WHEN rep THEN sku || '_' || CAST(p AS VARCHAR) ELSE sku END AS sku, product_name, wholesale_cost,
         CASE WHEN below AND wholesale_cost > 0 THEN wholesale_cost * 1.5 ELSE retail_price END AS retail_price,
         impressions, clicks, conversions, spend, revenue, inventory_level FROM p_marked),
pm AS (
  SELECT *, {_ratio('revenue', 'spend')} AS roas,
         {_ratio('retail_price - wholesale_cost', 'retail_price')} AS margin,
         {_ratio('revenue * ' + _ratio('retail_price - wholesale_cost', 'retail_price'), 'spend')} AS true_roas,
         revenue + clicks * 0.1 + 0.0 AS volume_score FROM products),
pp AS (
  SELECT *, (rank() OVER (ORDER BY volume_score) + (count(*) OVER (PARTITION BY volume_score) - 1) / 2.0)
            / count(*) OVER () * 100.0 AS volume_percentile FROM pm),
pt AS (
  SELECT *, CASE WHEN roas >= 3.0 AND volume_percentile >= 70 THEN 'Star'
                 WHEN roas >= 3.0 AND volume_percentile < 70 AND clicks >= 10 THEN 'Potential'
                 WHEN roas >= 2.0 AND roas < 3.0 AND volume_percentile >= 70 THEN 'Worker'
                 ELSE 'Cull' END AS tier FROM pp)"""

BIDS = f"""
kt AS (
  SELECT *, least(greatest(
           CASE WHEN roas > 4.5 THEN t * 1.2 WHEN roas < 1.5 THEN t * 0.7 ELSE t END, 0.5), 10.0) AS target_cpc
  FROM (SELECT *, (CASE WHEN conversions > 0 THEN revenue / conversions ELSE 100.0 END)
                  * (CASE WHEN conversions > 0 THEN conversion_rate / 100 ELSE 0.01 END) / 3.0 AS t,
               CASE WHEN conversions > 0 THEN revenue / conversions ELSE 100.0 END AS aov FROM kwm)),
ka AS (
  SELECT *, CASE WHEN impressions < 10 THEN 'none'
                 WHEN clicks >= 100 AND conversions = 0 THEN 'pause'
                 WHEN ctr < 0.1 AND impressions > 1000 THEN 'pause'
                 WHEN q > 1.1 THEN 'increase' WHEN q < 0.9 THEN 'decrease' ELSE 'none' END AS action,
            CASE WHEN impressions < 10 THEN NULL WHEN clicks >= 100 AND conversions = 0 THEN 'No conversions'
                 WHEN ctr < 0.1 AND impressions > 1000 THEN 'CTR too low' END AS reason,
            CASE WHEN impressions = 0 THEN NULL WHEN ctr > 5 THEN 1 WHEN ctr > 3 THEN 2 WHEN ctr > 1.5 THEN 3
                 WHEN ctr > 0.8 THEN 4 ELSE 5 END AS position
  FROM (SELECT *, CASE WHEN current_cpc > 0 THEN target_cpc / current_cpc ELSE 1.0 END AS q
        FROM (SELECT *, CASE WHEN clicks > 0 THEN spend / clicks ELSE current_bid END AS current_cpc FROM kt))),
fw AS (
  SELECT row_id, lower(regexp_extract(keyword_text, '[^\\s\\x{{a0}}]+')) AS w FROM keywords),
peers AS (
  SELECT fw.row_id, median(o.current_bid) AS peer_median_bid
  FROM fw JOIN keywords o ON o.row_id <> fw.row_id AND o.impressions > 100 AND fw.w <> ''
       AND contains(lower(o.keyword_text), fw.w)
  GROUP BY fw.row_id)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ORACLES: dict[str, str] = {
    "load_campaign_report": _with(CAMPAIGNS_LOADED) + """
SELECT row_id, campaign_id, campaign_name, status, daily_budget, total_spend, impressions, clicks, conversions,
       revenue, roas FROM c_typed""",
    "load_keyword_report": _with(KEYWORDS) + " SELECT * FROM keywords",
    "load_search_term_report": _with(TERMS) + """
SELECT row_id, search_term, keyword_id, campaign_id, impressions0 AS impressions, clicks, conversions, spend, revenue,
       share0 AS supplier_share, report_date, loaded_at FROM terms_typed""",
    "load_product_report": _with(PRODUCTS) + " SELECT * FROM p_typed",
    "normalize_report_dates": """
WITH l AS (SELECT DISTINCT ON (row_id) row_id, report_date, trim(report_date) AS d FROM search_term_report ORDER BY row_id)
SELECT row_id, report_date, coalesce(
  CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE END,
  CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')::DATE END
) AS report_day FROM l""",
    "campaign_metrics": _with(CAMPAIGNS_LOADED) + f"""
SELECT row_id, campaign_id, {_ratio('clicks', 'impressions')} * 100.0 AS ctr,
       {_ratio('conversions', 'clicks')} * 100.0 AS conversion_rate, {_ratio('total_spend', 'clicks')} AS cpc FROM campaigns""",
    "keyword_metrics": _with(KEYWORDS) + " SELECT row_id, keyword_id, roas, ctr, conversion_rate FROM kwm",
    "search_term_metrics": _with(TERMS) + """
SELECT row_id, search_term, roas, ctr, keyword_id IS NOT NULL AS is_targeted FROM tm""",
    "product_metrics": _with(PRODUCTS) + " SELECT row_id, sku, roas, margin, true_roas FROM pm",
    "account_performance": _with(CAMPAIGNS_LOADED) + f""",
t AS (SELECT coalesce(sum(total_spend), 0) AS s, coalesce(sum(revenue), 0) AS r, coalesce(sum(impressions), 0) AS i,
             coalesce(sum(clicks), 0) AS c, coalesce(sum(conversions), 0) AS v FROM campaigns)
SELECT s AS total_spend, r AS total_revenue, CAST(i AS BIGINT) AS total_impressions, CAST(c AS BIGINT) AS total_clicks,
       CAST(v AS BIGINT) AS total_conversions, {_ratio('r', 's')} AS roas, {_ratio('c', 'i')} * 100.0 AS ctr,
       {_ratio('v', 'c')} * 100.0 AS conversion_rate, {_ratio('s', 'r')} * 100.0 AS acos FROM t""",
    "search_term_coverage": _with(TERMS) + """
SELECT CAST(count(*) AS BIGINT) AS total_search_terms, CAST(count(keyword_id) AS BIGINT) AS targeted_search_terms,
       CAST(count(*) - count(keyword_id) AS BIGINT) AS untargeted_search_terms,
       CASE WHEN count(*) > 0 THEN count(keyword_id) / count(*) * 100.0 ELSE 0.0 END AS coverage_rate FROM terms""",
    "product_volume_percentile": _with(PRODUCTS) + " SELECT row_id, sku, volume_score, volume_percentile FROM pp",
    "product_tiers": _with(PRODUCTS) + " SELECT row_id, sku, tier FROM pt",
    "product_tier_metrics": _with(PRODUCTS) + """
SELECT t.tier, CAST(coalesce(count(pt.row_id), 0) AS BIGINT) AS products, coalesce(sum(spend), 0.0) AS total_spend,
       coalesce(sum(revenue), 0.0) AS total_revenue, coalesce(avg(roas), 0.0) AS avg_roas, coalesce(avg(margin), 0.0) AS avg_margin
FROM (VALUES ('Star'), ('Potential'), ('Worker'), ('Cull')) t(tier) LEFT JOIN pt ON pt.tier = t.tier GROUP BY t.tier""",
    "product_roas_bands": _with(PRODUCTS) + """
SELECT b.band, CAST(count(x.row_id) AS BIGINT) AS products, coalesce(sum(spend), 0.0) AS spend, coalesce(sum(revenue), 0.0) AS revenue
FROM (VALUES ('Poor'), ('Below Target'), ('On Target'), ('Star')) b(band)
LEFT JOIN (SELECT *, CASE WHEN roas <= 1 THEN 'Poor' WHEN roas <= 2 THEN 'Below Target' WHEN roas <= 3 THEN 'On Target'
                          ELSE 'Star' END AS band FROM pm) x ON x.band = b.band GROUP BY b.band""",
    "median_keyword_cpc": _with(KEYWORDS) + """
SELECT coalesce(median(spend / clicks), 1.5) AS median_cpc FROM keywords WHERE clicks > 0""",
    "target_cpc": _with(KEYWORDS, BIDS) + " SELECT row_id, keyword_id, target_cpc FROM kt",
    "bid_actions": _with(KEYWORDS, BIDS) + " SELECT row_id, keyword_id, current_cpc, action, reason FROM ka",
    "estimated_ad_position": _with(KEYWORDS, BIDS) + " SELECT row_id, keyword_id, CAST(position AS INT) AS position FROM ka",
    "peer_median_bid": _with(KEYWORDS, BIDS) + """
SELECT k.row_id, k.keyword_id, p.peer_median_bid FROM keywords k LEFT JOIN peers p USING (row_id)""",
    "bid_decreases": _with(KEYWORDS, BIDS) + f""",
d AS (SELECT *, {_r('greatest(target_cpc, current_bid * 0.7, 0.5)', 2)} AS rec,
             CASE WHEN revenue = 0 THEN 100.0 ELSE spend / revenue * 100.0 END AS acos FROM ka WHERE action = 'decrease')
SELECT row_id, keyword_id, current_bid, rec AS recommended_bid,
       CASE WHEN current_bid > 0 THEN {_r('(rec - current_bid) / current_bid * 100.0', 1)} END AS bid_change_percentage,
       coalesce(nullif(concat_ws('; ',
         CASE WHEN roas < 3.0 THEN 'ROAS ' || {_f('roas', 1)} || 'x below target' END,
         CASE WHEN conversion_rate < 0.5 THEN 'Low conversion rate ' || {_f('conversion_rate', 1)} || '%' END,
         CASE WHEN acos > 33.3 THEN 'ACoS ' || {_f('acos', 1)} || '% exceeds target' END), ''),
         'Reducing spend to improve efficiency') AS rationale FROM d""",
    "bid_pauses": _with(KEYWORDS, BIDS) + f"""
SELECT row_id, keyword_id, current_bid, 0.0 AS recommended_bid, -100.0 AS bid_change_percentage, spend / 30.0 AS spend_savings,
       reason || '. ' || CAST(clicks AS VARCHAR) || ' clicks, $' || {_f('spend', 2)} || ' spent' AS rationale
FROM ka WHERE action = 'pause'""",
    "bid_increases": _with(KEYWORDS, BIDS) + f""",
i AS (SELECT ka.*, p.peer_median_bid AS P, current_bid * 1.3 AS cap FROM ka LEFT JOIN peers p USING (row_id) WHERE action = 'increase'),
j AS (SELECT *, {_r('least(target_cpc, cap)', 2)} AS new FROM i)
SELECT row_id, keyword_id, current_bid,
       CASE WHEN P IS NOT NULL AND P <> 0 AND new < P * 0.8 THEN {_r('least(P * 0.9, cap)', 2)} ELSE new END AS recommended_bid,
       CASE WHEN current_bid > 0 THEN {_r('(new - current_bid) / current_bid * 100.0', 1)} END AS bid_change_percentage,
       coalesce(nullif(concat_ws('; ',
         CASE WHEN roas > 3.0 THEN 'ROAS ' || {_f('roas', 1)} || 'x exceeds target' END,
         CASE WHEN conversion_rate > 2 THEN 'High conversion rate ' || {_f('conversion_rate', 1)} || '%' END,
         CASE WHEN position > 3 THEN 'Low ad position (est. #' || CAST(position AS VARCHAR) || ')' END,
         CASE WHEN P IS NOT NULL AND P <> 0 AND current_bid < P * 0.8 THEN 'Below competitor avg $' || {_f('P', 2)} END), ''),
         'Opportunity to capture more profitable traffic') AS rationale FROM j""",
    "zero_conversion_negatives": _with(TERMS) + f"""
SELECT search_term AS negative_keyword, 'exact' AS match_type, 'account' AS application_level,
       list_sort(list_distinct(list(campaign_id))) AS affected_campaigns, sum(spend) AS wasted_spend,
       CAST(sum(clicks) AS BIGINT) AS wasted_clicks, [search_term] AS search_terms_blocked,
       'No conversions from ' || CAST(sum(clicks) AS VARCHAR) || ' clicks, $' || {_f('sum(spend)', 2)} || ' spent' AS rationale,
       0.95::DOUBLE AS confidence_score
FROM terms WHERE conversions = 0 AND clicks >= 50 AND spend >= 10 GROUP BY search_term""",
    "search_term_tokens": _with(TERMS) + """,
t AS (SELECT row_id, unnest(regexp_extract_all(lower(search_term), '[\\p{L}\\p{N}\\p{M}_]+')) AS token,
             generate_subscripts(regexp_extract_all(lower(search_term), '[\\p{L}\\p{N}\\p{M}_]+'), 1) AS i FROM terms),
k AS (SELECT * FROM t WHERE length(token) > 3 AND NOT regexp_full_match(token, '[0-9]+')
        AND token NOT IN ('the','a','an','and','or','but','in','on','at','to','for','of','with','by','from','about','as','into','through'))
SELECT row_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY i) - 1 AS INT) AS pos, token FROM k""",
    "expansion_seeds": _with(TERMS) + """,
e AS (SELECT * FROM tm WHERE keyword_id IS NULL AND (impressions >= 50 OR conversions > 0))
SELECT row_id, 1 AS pass, search_term FROM e WHERE roas >= 3.0 OR conversions > 0
UNION ALL SELECT row_id, 2 AS pass, search_term FROM e WHERE impressions >= 500 AND supplier_share <= 20""",
    "keyword_efficiency_extremes": _with(KEYWORDS) + """,
s AS (SELECT row_id, keyword_id, roas * conversion_rate AS efficiency_score FROM kwm)
SELECT * FROM (SELECT 'top' AS side, row_number() OVER (ORDER BY efficiency_score DESC, row_id) AS rank, row_id, keyword_id,
                      efficiency_score FROM s) WHERE rank <= 20
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side, row_number() OVER (ORDER BY efficiency_score, row_id) AS rank, row_id, keyword_id,
                      efficiency_score FROM s) WHERE rank <= 20""",
}

# Findings carry a free-text message; these statements give every other column.
PARTIAL_ORACLES: dict[str, str] = {
    "validate_keywords": _with(KEYWORDS) + """,
m AS (SELECT *, row_number() OVER (PARTITION BY keyword_id ORDER BY row_id) > 1 AS rep FROM keywords)
SELECT 'keyword' AS entity, row_id, keyword_id AS key, sev AS severity, rule FROM m, (VALUES
  ('error', 'empty_id'), ('error', 'duplicate_id'), ('warning', 'invalid_bid'), ('warning', 'invalid_match_type'),
  ('warning', 'impressions_without_clicks')) v(sev, rule)
WHERE (rule = 'empty_id' AND keyword_id = '') OR (rule = 'duplicate_id' AND rep)
   OR (rule = 'invalid_bid' AND current_bid <= 0)
   OR (rule = 'invalid_match_type' AND match_type NOT IN ('exact', 'phrase', 'broad'))
   OR (rule = 'impressions_without_clicks' AND impressions > 1000 AND clicks = 0)""",
    "validate_search_terms": _with(TERMS) + """
SELECT 'search_term' AS entity, row_id, search_term AS key, 'warning' AS severity, rule FROM terms,
  (VALUES ('share_over_100'), ('clicks_without_impressions'), ('impressions_without_clicks')) v(rule)
WHERE (rule = 'share_over_100' AND share0 > 100) OR (rule = 'clicks_without_impressions' AND clicks > 0 AND impressions0 = 0)
   OR (rule = 'impressions_without_clicks' AND impressions > 1000 AND clicks = 0)""",
    "validate_campaigns": _with(CAMPAIGNS_LOADED) + """
SELECT 'campaign' AS entity, row_id, campaign_id AS key, sev AS severity, rule FROM c_marked, (VALUES
  ('error', 'empty_id'), ('warning', 'duplicate_id'), ('warning', 'spend_without_revenue'),
  ('warning', 'clicks_exceed_impressions'), ('warning', 'conversions_exceed_clicks')) v(sev, rule)
WHERE (rule = 'empty_id' AND campaign_id = '') OR (rule = 'duplicate_id' AND rep)
   OR (rule = 'spend_without_revenue' AND total_spend > 0 AND revenue = 0)
   OR (rule = 'clicks_exceed_impressions' AND clicks > impressions)
   OR (rule = 'conversions_exceed_clicks' AND conversions > least(clicks, impressions))""",
    "validate_products": _with(PRODUCTS) + """
SELECT 'product' AS entity, row_id, sku AS key, sev AS severity, rule FROM p_marked, (VALUES
  ('error', 'empty_sku'), ('warning', 'duplicate_sku'), ('warning', 'price_below_cost'), ('warning', 'out_of_stock')) v(sev, rule)
WHERE (rule = 'empty_sku' AND sku = '') OR (rule = 'duplicate_sku' AND rep) OR (rule = 'price_below_cost' AND below)
   OR (rule = 'out_of_stock' AND inventory_level = 0)""",
}


BUDGETS = f"""
cm AS (
  SELECT c.*, {_ratio('clicks', 'impressions')} * 100.0 AS ctr, {_ratio('conversions', 'clicks')} * 100.0 AS conversion_rate,
         k.kw_spend, k.kw_revenue, k.kw_clicks, total_spend / 30.0 AS daily_spend
  FROM campaigns c LEFT JOIN (SELECT campaign_id, sum(spend) AS kw_spend, sum(revenue) AS kw_revenue,
                                     CAST(sum(clicks) AS BIGINT) AS kw_clicks FROM keywords GROUP BY campaign_id) k USING (campaign_id)),
cu AS (
  SELECT *, CASE WHEN daily_budget > 0 THEN least(daily_spend / daily_budget, 1.0)
                 WHEN daily_budget = 0 AND total_spend > 0 THEN 1.0 END AS u FROM cm),
cs AS (
  SELECT *, CASE WHEN u > 0 AND impressions > 0 THEN u ELSE 0.0 END AS impression_share FROM cu),
cb AS (
  SELECT *, 100.0 - impression_share AS lost, roas * 0.4 + conversion_rate * 0.3 + ctr * 0.3 AS efficiency_score,
         (100.0 - impression_share) * 0.5 + least(roas / 3.0, 2.0) * 25 AS scalability_score FROM cs),
bd AS (
  SELECT *, CASE WHEN roas >= 3.0 AND u >= 0.8 THEN 'grow' WHEN roas >= 1.5 AND roas < 3.0 AND lost > 20 THEN 'scale'
                 WHEN roas < 1.5 AND conversions = 0 AND clicks > 100 THEN 'pause' WHEN roas < 1.5 THEN 'cut' END AS kase,
            CASE WHEN u >= 0.95 THEN 1.5 WHEN u >= 0.85 THEN 1.3 ELSE 1.2 END::DOUBLE AS f0 FROM cb),
be AS (
  SELECT *, CASE kase WHEN 'grow' THEN {_r("least(daily_budget * (CASE WHEN roas > 4.5 THEN f0 * 1.2 ELSE f0 END), 1000.0)", 2)}
                      WHEN 'scale' THEN {_r("least(daily_budget * (1.1 + (scalability_score / 100) * 0.2), 1000.0)", 2)}
                      WHEN 'pause' THEN 0.0
                      WHEN 'cut' THEN {_r("greatest(daily_budget * (CASE WHEN conversions = 0 AND clicks > 50 THEN 0.3 WHEN roas < 1.0 THEN 0.5 ELSE 0.7 END), 10.0)", 2)}
                 END AS new,
            CASE kase WHEN 'grow' THEN (CASE WHEN roas > 4.5 THEN 1 ELSE 2 END) WHEN 'scale' THEN 3 WHEN 'cut' THEN 4 ELSE 5 END AS priority
  FROM bd WHERE kase IS NOT NULL),
brec AS (
  SELECT *, row_number() OVER (ORDER BY priority, row_id) AS rank FROM be
  WHERE kase IN ('pause', 'cut') OR new > daily_budget * 1.05)"""

ORACLES.update({
    "campaign_budget_metrics": _with(CAMPAIGNS_LOADED, KEYWORDS, BUDGETS) + """
SELECT row_id, campaign_id, kw_spend, kw_revenue, kw_clicks, daily_spend, u AS budget_utilization, impression_share,
       lost AS impression_share_lost, efficiency_score, scalability_score FROM cb""",
    "budget_recommendations": _with(CAMPAIGNS_LOADED, KEYWORDS, BUDGETS) + f"""
SELECT CAST(rank AS BIGINT) AS rank, row_id, campaign_id, campaign_name, daily_budget AS current_budget, new AS recommended_budget,
       new - daily_budget AS budget_change,
       CASE WHEN daily_budget > 0 THEN {_r('(new - daily_budget) / daily_budget * 100.0', 1)} END AS budget_change_percentage,
       CASE kase WHEN 'pause' THEN 'pause' WHEN 'cut' THEN 'decrease' ELSE 'increase' END AS action,
       CAST(priority AS INT) AS priority FROM brec""",
    "campaign_keyword_performance": _with(CAMPAIGNS_LOADED, KEYWORDS) + """
SELECT k.row_id, k.keyword_id, k.campaign_id, c.campaign_name, c.daily_budget, k.spend,
       CASE WHEN c.daily_budget > 0 THEN s.S / c.daily_budget END AS budget_utilization,
       CASE WHEN s.S > 0 THEN k.spend / s.S END AS keyword_share_of_campaign
FROM keywords k LEFT JOIN campaigns c USING (campaign_id)
LEFT JOIN (SELECT campaign_id, sum(spend) AS S FROM keywords GROUP BY campaign_id) s USING (campaign_id)""",
    "search_term_opportunities": _with(TERMS) + """,
o AS (SELECT row_id, search_term, impressions, roas, supplier_share,
             impressions * 0.3::DOUBLE + roas * 1000 * 0.4::DOUBLE + supplier_share * 10 * 0.3::DOUBLE AS opportunity_score
      FROM tm WHERE keyword_id IS NULL AND impressions >= 100)
SELECT *, CAST(row_number() OVER (ORDER BY opportunity_score DESC, row_id) AS BIGINT) AS rank FROM o""",
    "product_campaign_matrix": _with(PRODUCTS, KEYWORDS) + """
SELECT p.row_id, p.sku, p.spend AS spend_product, p.revenue AS revenue_product, p.clicks AS clicks_product,
       p.conversions AS conversions_product, k.s AS spend_campaign, k.r AS revenue_campaign, k.c AS clicks_campaign,
       k.v AS conversions_campaign
FROM products p LEFT JOIN (SELECT campaign_id, sum(spend) AS s, sum(revenue) AS r, CAST(sum(clicks) AS BIGINT) AS c,
                                  CAST(sum(conversions) AS BIGINT) AS v FROM keywords GROUP BY campaign_id) k
ON p.sku = k.campaign_id""",
    "low_quality_negatives": _with(TERMS) + f""",
g AS (SELECT *, string_split_regex(trim(lower(search_term), ' \\t\\n'), '[\\s\\x{{a0}}]+') AS ws FROM tm)
SELECT row_id, search_term AS negative_keyword, 'phrase' AS match_type, 'campaign' AS application_level,
       [campaign_id] AS affected_campaigns, spend AS wasted_spend, clicks AS wasted_clicks, [search_term] AS search_terms_blocked,
       'Very low CTR ' || {_f('ctr', 2)} || '% with ' || CAST(impressions AS VARCHAR) || ' impressions' AS rationale,
       0.8::DOUBLE AS confidence_score
FROM g WHERE ctr < 0.5 AND impressions >= 1000 AND conversions = 0 AND (
  (len(ws) = 1 AND ws[1] IN ('furniture','decor','home','office','bedroom','living','kitchen'))
  OR (len(ws) <= 2 AND list_bool_and(list_transform(ws, lambda w: w IN ('the','a','an','and','or','but','in','on','at','to','for',
      'of','with','by','from','about','as','into','through') OR length(w) <= 3))))""",
})


PRODUCT_PLAN = f"""
tot AS (SELECT coalesce(sum(spend), 0) AS total FROM pt),
pr AS (
  SELECT pt.*, CASE WHEN total > 0 THEN spend / total ELSE 0.0 END AS s,
         tier = 'Star' AND coalesce(inventory_level < conversions * 7, false) AS low_stock,
         tier = 'Cull' AND conversions = 0 AND clicks > 50 AS pause,
         tier = 'Cull' AND NOT (conversions = 0 AND clicks > 50) AND roas < 1 AS reduce
  FROM pt, tot),
pa AS (
  SELECT *, CASE WHEN tier = 'Star' THEN 1 WHEN tier = 'Potential' THEN 2 WHEN tier = 'Worker' THEN 3 WHEN pause THEN 5 ELSE 4 END AS priority,
         CASE WHEN tier = 'Star' THEN 'Scale aggressively with dedicated campaign'
              WHEN tier = 'Potential' THEN 'Increase exposure through higher bids and budget'
              WHEN tier = 'Worker' THEN 'Optimize for efficiency - reduce bids gradually'
              WHEN pause THEN 'Pause immediately' WHEN reduce THEN 'Reduce bids by 50% or pause'
              ELSE 'Test with minimal budget' END AS recommended_action,
         CASE WHEN tier = 'Star' THEN (CASE WHEN roas > 4 THEN 1.2 ELSE 1.1 END)::DOUBLE * (CASE WHEN low_stock THEN 0.9 ELSE 1.0 END)::DOUBLE
              WHEN tier = 'Potential' THEN 1.15 WHEN tier = 'Worker' THEN 0.95 WHEN pause THEN 0.0 WHEN reduce THEN 0.5
              ELSE 0.7 END::DOUBLE AS bid_multiplier,
         CASE WHEN tier = 'Star' THEN s * 1.5::DOUBLE * 100 WHEN tier = 'Potential' THEN s * 2.0::DOUBLE * 100
              WHEN tier = 'Worker' THEN s * 0.8::DOUBLE * 100 WHEN pause THEN 0.0 WHEN reduce THEN 0.5 ELSE 1.0 END::DOUBLE
              AS budget_allocation_percentage
  FROM pr),
pk AS (SELECT *, CAST(row_number() OVER (ORDER BY priority, row_id) AS BIGINT) AS rank FROM pa)"""

BID_RECS = f"""
pe AS (SELECT ka.*, p.peer_median_bid AS P FROM ka LEFT JOIN peers p USING (row_id)),
ch AS (
  SELECT *, CASE WHEN action = 'increase' THEN
              CASE WHEN P IS NOT NULL AND P <> 0 AND {_r('least(target_cpc, current_bid * 1.3)', 2)} < P * 0.8
                   THEN {_r('least(P * 0.9, current_bid * 1.3)', 2)} ELSE {_r('least(target_cpc, current_bid * 1.3)', 2)} END
            WHEN action = 'decrease' THEN {_r('greatest(target_cpc, current_bid * 0.7, 0.5)', 2)} ELSE 0.0 END AS rec,
         CASE WHEN action = 'increase' THEN {_r('least(target_cpc, current_bid * 1.3)', 2)}
              WHEN action = 'decrease' THEN {_r('greatest(target_cpc, current_bid * 0.7, 0.5)', 2)} END AS pct_base
  FROM pe WHERE action IN ('increase', 'decrease', 'pause')),
im AS (
  SELECT *, CASE WHEN current_bid > 0 THEN rec / current_bid ELSE 1.0 END AS r FROM ch),
im2 AS (
  SELECT *, 1 + (r - 1) * 0.5 AS imul, clicks * ((1 + (r - 1) * 0.5) * (1 + (r - 1) * 0.2)) AS clicks2 FROM im),
im3 AS (
  SELECT *, clicks2 * rec AS spend2, clicks2 * (conversion_rate / 100.0) * aov AS revenue2 FROM im2),
names AS (SELECT campaign_id, arg_min(campaign_name, row_id) AS campaign_name FROM campaigns GROUP BY campaign_id),
recs AS (
  SELECT im3.*, n.campaign_name,
         CASE WHEN action <> 'pause' THEN impressions * imul - impressions END AS impression_change,
         CASE WHEN action <> 'pause' THEN clicks2 - clicks END AS click_change,
         CASE WHEN action <> 'pause' THEN spend2 - spend END AS spend_change,
         CASE WHEN action <> 'pause' THEN revenue2 - revenue END AS revenue_change,
         CASE WHEN action <> 'pause' THEN (CASE WHEN spend2 > 0 THEN revenue2 / spend2 ELSE 0.0 END) - roas END AS roas_change
  FROM im3 LEFT JOIN names n USING (campaign_id))"""

ORACLES.update({
    "product_scores": _with(PRODUCTS) + """
SELECT row_id, sku, roas * true_roas AS efficiency_score,
       CASE WHEN inventory_level IS NOT NULL THEN inventory_level / greatest(conversions, 1) ELSE 100.0 END AS scalability_score,
       least(roas / 3.0, 2.0) * 30 + (100 - volume_percentile) * 0.3::DOUBLE
         + least(CASE WHEN inventory_level IS NOT NULL THEN inventory_level / greatest(conversions, 1) ELSE 100.0 END, 100.0) * 0.4::DOUBLE
         AS growth_potential
FROM pp""",
    "product_recommendations": _with(PRODUCTS, PRODUCT_PLAN) + """
SELECT rank, row_id, sku, product_name, tier AS current_tier, recommended_action, bid_multiplier, budget_allocation_percentage,
       CAST(priority AS INT) AS priority FROM pk""",
    "product_impact": _with(PRODUCTS, PRODUCT_PLAN) + f"""
SELECT rank, sku,
       CASE tier WHEN 'Star' THEN revenue * 0.3::DOUBLE WHEN 'Potential' THEN revenue * 0.5::DOUBLE END AS revenue_increase,
       CASE tier WHEN 'Star' THEN clicks * 0.25::DOUBLE WHEN 'Potential' THEN clicks * 0.6::DOUBLE END AS volume_increase,
       CASE WHEN tier = 'Star' THEN 5.0::DOUBLE END AS market_share_gain,
       CASE WHEN tier = 'Potential' THEN 0.7::DOUBLE END AS tier_upgrade_probability,
       CASE WHEN tier = 'Worker' THEN (3.0 - roas) * spend END AS efficiency_gain,
       CASE WHEN tier = 'Worker' THEN spend * 0.2::DOUBLE END AS spend_reduction,
       CASE WHEN tier = 'Cull' THEN spend * 0.8::DOUBLE END AS spend_savings,
       CASE WHEN tier = 'Cull' THEN 10.0::DOUBLE END AS efficiency_improvement,
       CASE tier
         WHEN 'Star' THEN 'Star performer: ROAS ' || {_f('roas', 1)} || 'x, #' || CAST(CAST(trunc(volume_percentile) AS BIGINT) AS VARCHAR)
                          || 'th percentile volume' || CASE WHEN low_stock THEN ' (Monitor inventory levels)' ELSE '' END
         WHEN 'Potential' THEN 'High potential: ROAS ' || {_f('roas', 1)} || 'x but low volume (percentile: ' || {_f('volume_percentile', 0)} || ')'
         WHEN 'Worker' THEN 'Volume driver but below target: ROAS ' || {_f('roas', 1)} || 'x vs target 3.0x'
         ELSE 'Poor performer: ROAS ' || {_f('roas', 1)} || 'x, low volume' END AS rationale
FROM pk""",
    "budget_impact": _with(CAMPAIGNS_LOADED, KEYWORDS, BUDGETS) + f""",
bi AS (SELECT *, CASE WHEN daily_budget > 0 THEN new / daily_budget ELSE 0.0 END AS ratio FROM brec),
bj AS (SELECT *, CASE WHEN u > 0 THEN least(ratio, 1 / u) ELSE ratio END AS a,
              coalesce(new * u - daily_budget * u, 0.0) AS dsc FROM bi)
SELECT CAST(rank AS BIGINT) AS rank, campaign_id, dsc AS daily_spend_change, impressions * (a - 1) AS impression_change,
       clicks * (a - 1) AS click_change, revenue * (a - 1) AS revenue_change, dsc * 30 AS monthly_spend_change,
       revenue * (a - 1) * 30 AS monthly_revenue_change, roas AS roas_impact,
       CASE WHEN priority <= 2 THEN concat_ws('; ', 'Strong ROAS ' || {_f('roas', 1)} || 'x',
              CASE WHEN u >= 0.9 THEN 'Hitting budget cap (' || {_f('u * 100.0', 0)} || '% utilization)' END,
              CASE WHEN lost > 30 THEN {_f('lost', 0)} || '% impression share opportunity' END,
              CASE WHEN conversion_rate > 2 THEN 'High conversion rate ' || {_f('conversion_rate', 1)} || '%' END)
            WHEN priority = 3 THEN 'Testing scale: ROAS ' || {_f('roas', 1)} || 'x, ' || {_f('lost', 0)} || '% impression share opportunity'
            ELSE concat_ws('; ', 'Low ROAS ' || {_f('roas', 1)} || 'x',
              CASE WHEN conversions = 0 THEN 'No conversions from ' || CAST(clicks AS VARCHAR) || ' clicks' END,
              CASE WHEN u < 0.5 THEN 'Low budget utilization ' || {_f('u * 100.0', 0)} || '%' END,
              CASE WHEN ctr < 0.5 THEN 'Poor CTR ' || {_f('ctr', 2)} || '%' END) END AS rationale
FROM bj""",
    "bid_recommendations": _with(CAMPAIGNS_LOADED, KEYWORDS, BIDS, BID_RECS) + f"""
SELECT CAST(row_number() OVER (ORDER BY abs(coalesce(revenue_change, 0.0)) DESC, row_id) AS BIGINT) AS rank, row_id, keyword_id,
       keyword_text, campaign_name, action, current_bid, rec AS recommended_bid,
       CASE WHEN action = 'pause' THEN -100.0 WHEN current_bid > 0 THEN {_r('(pct_base - current_bid) / current_bid * 100.0', 1)} END
         AS bid_change_percentage,
       impression_change, click_change, spend_change, revenue_change, roas_change,
       CASE WHEN action = 'pause' THEN spend / 30.0 END AS spend_savings,
       CASE WHEN action = 'pause' THEN reason || '. ' || CAST(clicks AS VARCHAR) || ' clicks, $' || {_f('spend', 2)} || ' spent'
            WHEN action = 'decrease' THEN coalesce(nullif(concat_ws('; ',
              CASE WHEN roas < 3.0 THEN 'ROAS ' || {_f('roas', 1)} || 'x below target' END,
              CASE WHEN conversion_rate < 0.5 THEN 'Low conversion rate ' || {_f('conversion_rate', 1)} || '%' END,
              CASE WHEN (CASE WHEN revenue = 0 THEN 100.0 ELSE spend / revenue * 100.0 END) > 33.3
                   THEN 'ACoS ' || {_f('CASE WHEN revenue = 0 THEN 100.0 ELSE spend / revenue * 100.0 END', 1)} || '% exceeds target' END), ''),
              'Reducing spend to improve efficiency')
            ELSE coalesce(nullif(concat_ws('; ',
              CASE WHEN roas > 3.0 THEN 'ROAS ' || {_f('roas', 1)} || 'x exceeds target' END,
              CASE WHEN conversion_rate > 2 THEN 'High conversion rate ' || {_f('conversion_rate', 1)} || '%' END,
              CASE WHEN position > 3 THEN 'Low ad position (est. #' || CAST(position AS VARCHAR) || ')' END,
              CASE WHEN P IS NOT NULL AND P <> 0 AND current_bid < P * 0.8 THEN 'Below competitor avg $' || {_f('P', 2)} END), ''),
              'Opportunity to capture more profitable traffic') END AS rationale
FROM recs""",
    "roas_vs_target": _with(CAMPAIGNS_LOADED) + """,
o AS (SELECT CASE WHEN coalesce(sum(total_spend), 0) > 0 THEN sum(revenue) / sum(total_spend) ELSE 0.0 END AS overall_roas FROM campaigns)
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INT) AS position, row_id, campaign_name, roas, overall_roas,
       3.0::DOUBLE AS target_roas, (overall_roas - 3.0) / 3.0 AS relative_gap
FROM (SELECT * FROM campaigns ORDER BY row_id LIMIT 10), o""",
    "phrase_variants": _with(TERMS) + """,
seeds AS (SELECT DISTINCT row_id, search_term FROM tm WHERE keyword_id IS NULL AND (impressions >= 50 OR conversions > 0)
          AND (roas >= 3.0 OR conversions > 0 OR (impressions >= 500 AND supplier_share <= 20))),
w AS (SELECT row_id, list_filter(string_split_regex(search_term, '[\\s\\x{a0}]+'), lambda x: x <> '') AS ws FROM seeds),
v AS (
  SELECT row_id, unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS variant FROM w WHERE len(ws) > 2
  UNION ALL
  SELECT row_id, c[1] || ' ' || c[2] FROM (SELECT row_id, list_filter(ws, lambda x: length(x) > 3 AND x <> 'with') AS c FROM w)
  WHERE len(c) >= 2)
SELECT DISTINCT row_id, variant FROM v""",
})


def _pattern_sql(groups: list[list[str]], min_spend: float | None, confidence: float, label: str) -> str:
    alts = ", ".join(
        f"({i + 1}, '(?i)\\b(?:" + "|".join(groups[i]) + ")\\b')" for i in range(len(groups))
    )
    having = f"HAVING sum(spend) >= {min_spend}" if min_spend is not None else ""
    return _with(TERMS) + f""",
pats(g, p) AS (VALUES {alts}),
hits AS (SELECT g AS group_no, row_id, search_term, campaign_id, spend, clicks, regexp_extract(search_term, p) AS m
         FROM terms, pats WHERE regexp_matches(search_term, p)),
agg AS (SELECT group_no, sum(spend) AS wasted_spend, CAST(sum(clicks) AS BIGINT) AS wasted_clicks,
               list_sort(list_distinct(list(campaign_id))) AS affected_campaigns, arg_min(m, row_id) AS negative_keyword
        FROM hits GROUP BY group_no {having}),
firsts AS (SELECT group_no, list(search_term ORDER BY row_id) AS terms FROM
           (SELECT *, row_number() OVER (PARTITION BY group_no ORDER BY row_id) AS n FROM hits) WHERE n <= 5 GROUP BY group_no)
SELECT CAST(a.group_no AS INT) AS group_no, negative_keyword, 'phrase' AS match_type, 'account' AS application_level,
       affected_campaigns, wasted_spend, wasted_clicks, terms AS search_terms_blocked,
       '{label}: ''' || negative_keyword || '''' AS rationale, {confidence}::DOUBLE AS confidence_score
FROM agg a JOIN firsts f USING (group_no)"""


def _groups():
    from .settings import COMPETITOR_GROUPS, IRRELEVANT_GROUPS

    return IRRELEVANT_GROUPS, COMPETITOR_GROUPS


ORACLES["irrelevant_negatives"] = _pattern_sql(_groups()[0], 10, 0.9, "Irrelevant term pattern")
ORACLES["competitor_negatives"] = _pattern_sql(_groups()[1], None, 1.0, "Competitor brand term")


SEEDS = """
seeds AS (SELECT DISTINCT row_id, search_term FROM tm WHERE keyword_id IS NULL AND (impressions >= 50 OR conversions > 0)
          AND (roas >= 3.0 OR conversions > 0 OR (impressions >= 500 AND supplier_share <= 20))),
w AS (SELECT row_id, search_term, list_filter(string_split_regex(search_term, '[\\s\\x{a0}]+'), lambda x: x <> '') AS ws FROM seeds),
pv AS (
  SELECT row_id, unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS variant FROM w WHERE len(ws) > 2
  UNION
  SELECT row_id, c[1] || ' ' || c[2] FROM (SELECT row_id, list_filter(ws, lambda x: length(x) > 3 AND x <> 'with') AS c FROM w)
  WHERE len(c) >= 2),
bc AS (SELECT row_id, search_term, list_filter(ws, lambda x: length(x) > 3 AND x NOT IN ('with', 'inch', 'feet')) AS c FROM w),
bv AS (
  SELECT row_id, c[1] AS variant FROM bc WHERE len(c) >= 1
  UNION SELECT row_id, c[1] || ' ' || c[2] FROM bc WHERE len(c) >= 2
  UNION SELECT row_id, unnest(regexp_extract_all(lower(search_term),
        '\\b(?:table|chair|lamp|rug|sofa|bed|desk|cabinet|shelf|mirror)\\b')) FROM bc),
cand AS (
  SELECT row_id, lower(search_term) AS keyword_text, 'exact' AS match_type FROM seeds
  UNION SELECT row_id, variant, 'phrase' FROM pv
  UNION SELECT row_id, variant, 'broad' FROM bv)"""

ORACLES.update({
    "broad_variants": _with(TERMS, SEEDS) + " SELECT DISTINCT row_id, variant FROM bv",
    "keyword_candidates": _with(TERMS, KEYWORDS, SEEDS) + """
SELECT row_id, keyword_text, match_type FROM cand
WHERE lower(keyword_text) NOT IN (SELECT lower(keyword_text) FROM keywords)""",
    "wasted_word_negatives": _with(TERMS) + """,
l AS (SELECT * FROM terms WHERE spend >= 10 AND conversions = 0),
t AS (SELECT row_id, search_term, campaign_id, spend, clicks,
             unnest(regexp_extract_all(lower(search_term), '[\\p{L}\\p{N}\\p{M}_]+')) AS token,
             generate_subscripts(regexp_extract_all(lower(search_term), '[\\p{L}\\p{N}\\p{M}_]+'), 1) AS i FROM l),
k AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY i) - 1 AS pos FROM t
      WHERE length(token) > 3 AND NOT regexp_full_match(token, '[0-9]+')
        AND token NOT IN ('the','a','an','and','or','but','in','on','at','to','for','of','with','by','from','about','as','into','through')),
g AS (SELECT token, sum(spend) AS wasted_spend, CAST(sum(clicks) AS BIGINT) AS wasted_clicks,
             list_sort(list_distinct(list(campaign_id))) AS affected_campaigns,
             list(search_term ORDER BY row_id, pos)[1:5] AS search_terms_blocked
      FROM k GROUP BY token HAVING sum(spend) >= 30 AND sum(clicks) >= 50)
SELECT token AS negative_keyword, 'phrase' AS match_type,
       CASE WHEN len(affected_campaigns) = 1 THEN 'campaign' ELSE 'account' END AS application_level,
       affected_campaigns, wasted_spend, wasted_clicks, search_terms_blocked,
       'Common word in non-converting terms: ''' || token || '''' AS rationale, 0.7::DOUBLE AS confidence_score FROM g""",
    "capped_budget_recommendations": _with(CAMPAIGNS_LOADED, KEYWORDS, BUDGETS) + f""",
n AS (SELECT sum(new) AS N, sum(new) * 0.8 AS cap FROM brec),
c AS (SELECT b.*, CASE WHEN cap <> 0 AND cap < N AND kase IN ('grow', 'scale')
                       THEN {_r('daily_budget + (new - daily_budget) * (cap / N)', 2)} ELSE new END AS capped FROM brec b, n)
SELECT CAST(rank AS BIGINT) AS rank, row_id, campaign_id, daily_budget AS current_budget, capped AS recommended_budget,
       capped - daily_budget AS budget_change,
       CASE WHEN daily_budget > 0 THEN {_r('(capped - daily_budget) / daily_budget * 100.0', 1)} END AS budget_change_percentage,
       CASE kase WHEN 'pause' THEN 'pause' WHEN 'cut' THEN 'decrease' ELSE 'increase' END AS action,
       CAST(priority AS INT) AS priority FROM c""",
})


def _pattern_ctes(prefix: str, groups: list[list[str]], min_spend: float | None, confidence: float, label: str) -> str:
    alts = ", ".join(f"({i + 1}, '(?i)\\b(?:" + "|".join(groups[i]) + ")\\b')" for i in range(len(groups)))
    having = f"HAVING sum(spend) >= {min_spend}" if min_spend is not None else ""
    return f"""
{prefix}_pats(g, p) AS (VALUES {alts}),
{prefix}_hits AS (SELECT g AS group_no, row_id, search_term, campaign_id, spend, clicks, regexp_extract(search_term, p) AS m
         FROM terms, {prefix}_pats WHERE regexp_matches(search_term, p)),
{prefix}_agg AS (SELECT group_no, sum(spend) AS wasted_spend, CAST(sum(clicks) AS BIGINT) AS wasted_clicks,
               list_sort(list_distinct(list(campaign_id))) AS affected_campaigns, arg_min(m, row_id) AS negative_keyword
        FROM {prefix}_hits GROUP BY group_no {having}),
{prefix}_firsts AS (SELECT group_no, list(search_term ORDER BY row_id) AS terms FROM
           (SELECT *, row_number() OVER (PARTITION BY group_no ORDER BY row_id) AS n FROM {prefix}_hits) WHERE n <= 5 GROUP BY group_no),
{prefix} AS (SELECT CAST(a.group_no AS INT) AS group_no, negative_keyword, 'phrase' AS match_type, 'account' AS application_level,
       affected_campaigns, wasted_spend, wasted_clicks, terms AS search_terms_blocked,
       '{label}: ''' || negative_keyword || '''' AS rationale, {confidence}::DOUBLE AS confidence_score
FROM {prefix}_agg a JOIN {prefix}_firsts f USING (group_no))"""


_ZERO = f"""
n1 AS (SELECT search_term AS negative_keyword, 'exact' AS match_type, 'account' AS application_level,
       list_sort(list_distinct(list(campaign_id))) AS affected_campaigns, sum(spend) AS wasted_spend,
       CAST(sum(clicks) AS BIGINT) AS wasted_clicks, [search_term] AS search_terms_blocked,
       'No conversions from ' || CAST(sum(clicks) AS VARCHAR) || ' clicks, $' || {_f('sum(spend)', 2)} || ' spent' AS rationale,
       0.95::DOUBLE AS confidence_score
FROM terms WHERE conversions = 0 AND clicks >= 50 AND spend >= 10 GROUP BY search_term)"""

_LOW = f"""
g2 AS (SELECT *, string_split_regex(trim(lower(search_term), ' \\t\\n'), '[\\s\\x{{a0}}]+') AS ws FROM tm),
n2 AS (SELECT row_id, search_term AS negative_keyword, 'phrase' AS match_type, 'campaign' AS application_level,
       [campaign_id] AS affected_campaigns, spend AS wasted_spend, clicks AS wasted_clicks, [search_term] AS search_terms_blocked,
       'Very low CTR ' || {_f('ctr', 2)} || '% with ' || CAST(impressions AS VARCHAR) || ' impressions' AS rationale,
       0.8::DOUBLE AS confidence_score
FROM g2 WHERE ctr < 0.5 AND impressions >= 1000 AND conversions = 0 AND (
  (len(ws) = 1 AND ws[1] IN ('furniture','decor','home','office','bedroom','living','kitchen'))
  OR (len(ws) <= 2 AND list_bool_and(list_transform(ws, lambda w: w IN ('the','a','an','and','or','but','in','on','at','to','for',
      'of','with','by','from','about','as','into','through') OR length(w) <= 3)))))"""

_WORDS = r"""
l5 AS (SELECT * FROM terms WHERE spend >= 10 AND conversions = 0),
t5 AS (SELECT row_id, search_term, campaign_id, spend, clicks,
             unnest(regexp_extract_all(lower(search_term), '[\p{L}\p{N}\p{M}_]+')) AS token,
             generate_subscripts(regexp_extract_all(lower(search_term), '[\p{L}\p{N}\p{M}_]+'), 1) AS i FROM l5),
k5 AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY i) - 1 AS pos FROM t5
      WHERE length(token) > 3 AND NOT regexp_full_match(token, '[0-9]+')
        AND token NOT IN ('the','a','an','and','or','but','in','on','at','to','for','of','with','by','from','about','as','into','through')),
g5 AS (SELECT token, sum(spend) AS wasted_spend, CAST(sum(clicks) AS BIGINT) AS wasted_clicks,
             list_sort(list_distinct(list(campaign_id))) AS affected_campaigns,
             list(search_term ORDER BY row_id, pos)[1:5] AS search_terms_blocked, min(row_id * 100000 + pos) AS first_key
      FROM k5 GROUP BY token HAVING sum(spend) >= 30 AND sum(clicks) >= 50),
n5 AS (SELECT token AS negative_keyword, 'phrase' AS match_type,
       CASE WHEN len(affected_campaigns) = 1 THEN 'campaign' ELSE 'account' END AS application_level,
       affected_campaigns, wasted_spend, wasted_clicks, search_terms_blocked,
       'Common word in non-converting terms: ''' || token || '''' AS rationale, 0.7::DOUBLE AS confidence_score, first_key FROM g5)"""

MERGED = ",".join([
    _ZERO, _LOW, _pattern_ctes("n3", _groups()[0], 10, 0.9, "Irrelevant term pattern"),
    _pattern_ctes("n4", _groups()[1], None, 1.0, "Competitor brand term"), _WORDS,
    """
allneg AS (
  SELECT *, 1 AS e0, negative_keyword AS e1, -1 AS e2 FROM (SELECT negative_keyword, match_type, application_level, affected_campaigns,
         wasted_spend, wasted_clicks, search_terms_blocked, rationale, confidence_score FROM n1)
  UNION ALL SELECT negative_keyword, match_type, application_level, affected_campaigns, wasted_spend, wasted_clicks,
         search_terms_blocked, rationale, confidence_score, 2, '', row_id FROM n2
  UNION ALL SELECT negative_keyword, match_type, application_level, affected_campaigns, wasted_spend, wasted_clicks,
         search_terms_blocked, rationale, confidence_score, 3, '', group_no FROM n3
  UNION ALL SELECT negative_keyword, match_type, application_level, affected_campaigns, wasted_spend, wasted_clicks,
         search_terms_blocked, rationale, confidence_score, 4, '', group_no FROM n4
  UNION ALL SELECT negative_keyword, match_type, application_level, affected_campaigns, wasted_spend, wasted_clicks,
         search_terms_blocked, rationale, confidence_score, 5, '', first_key FROM n5),
keyed AS (SELECT *, lower(negative_keyword) AS k FROM allneg),
lead AS (SELECT k, match_type, arg_min(struct_pack(negative_keyword, application_level, rationale, confidence_score,
                search_terms_blocked, e0, e1, e2), struct_pack(nc := -confidence_score, e0, e1, e2)) AS l,
                sum(wasted_spend) AS wasted_spend, CAST(sum(wasted_clicks) AS BIGINT) AS wasted_clicks, count(*) AS n,
                list_sort(list_distinct(flatten(list(affected_campaigns)))) AS affected_campaigns,
                list_sort(list_distinct(flatten(list(search_terms_blocked))))[1:10] AS union_terms
         FROM keyed GROUP BY k, match_type),
negrecs AS (
  SELECT CAST(row_number() OVER (ORDER BY wasted_spend DESC, l.confidence_score DESC, l.e0, l.e1, l.e2) AS BIGINT) AS rank,
         l.negative_keyword AS negative_keyword, match_type, l.application_level AS application_level, affected_campaigns,
         wasted_spend, wasted_clicks, CASE WHEN n = 1 THEN l.search_terms_blocked ELSE union_terms END AS search_terms_blocked,
         l.rationale AS rationale, l.confidence_score AS confidence_score FROM lead)"""])

ORACLES.update({
    "negative_recommendations": _with(TERMS, MERGED) + " SELECT * FROM negrecs",
    "negative_review": _with(TERMS, MERGED) + """
SELECT rank, negative_keyword, lower(match_type) AS match_type, application_level AS level, wasted_spend,
       CAST(len(affected_campaigns) AS INT) AS campaigns_affected, confidence_score AS confidence FROM negrecs""",
    "negative_upload": _with(TERMS, MERGED) + """
SELECT rank, campaign_id, CASE WHEN application_level = 'campaign' THEN '' ELSE 'Account Level' END AS campaign_name,
       negative_keyword, upper(match_type[1]) || lower(match_type[2:]) AS match_type,
       CASE WHEN application_level = 'campaign' THEN 'Campaign' ELSE 'Account' END AS level
FROM (SELECT *, unnest(CASE WHEN application_level = 'campaign' THEN affected_campaigns ELSE ['All'] END) AS campaign_id FROM negrecs)""",
})


_BID_SELECT = ORACLES["bid_recommendations"].rsplit("\nSELECT CAST(row_number()", 1)[1]
BID_TABLE = ",\nbidrecs AS (SELECT CAST(row_number()" + _BID_SELECT + ")"
_BUDGET_IMPACT_SELECT = ORACLES["budget_impact"].split("\nSELECT CAST(rank AS BIGINT) AS rank, campaign_id, dsc", 1)[1]
BUDGET_TABLE = """,
bi AS (SELECT *, CASE WHEN daily_budget > 0 THEN new / daily_budget ELSE 0.0 END AS ratio FROM brec),
bj AS (SELECT *, CASE WHEN u > 0 THEN least(ratio, 1 / u) ELSE ratio END AS a,
              coalesce(new * u - daily_budget * u, 0.0) AS dsc FROM bi),
budgetplan AS (SELECT CAST(rank AS BIGINT) AS rank, campaign_id, campaign_name, daily_budget, new, priority, kase, dsc""" + _BUDGET_IMPACT_SELECT + ")"

_ALL = _with(CAMPAIGNS_LOADED, KEYWORDS, BIDS, BID_RECS) + BID_TABLE + "," + BUDGETS + BUDGET_TABLE

ORACLES.update({
    "bid_review": _with(CAMPAIGNS_LOADED, KEYWORDS, BIDS, BID_RECS) + BID_TABLE + """
SELECT rank, keyword_id, keyword_text AS keyword, current_bid, recommended_bid, bid_change_percentage AS change_pct, action,
       CASE WHEN action = 'pause' THEN 0.0 ELSE revenue_change END AS expected_revenue_impact FROM bidrecs""",
    "bid_upload": _with(CAMPAIGNS_LOADED, KEYWORDS, BIDS, BID_RECS) + BID_TABLE + """
SELECT rank, keyword_id, keyword_text AS keyword, current_bid, recommended_bid AS new_bid, bid_change_percentage AS bid_change_pct,
       action, rationale FROM bidrecs WHERE action <> 'pause'""",
    "budget_review": _ALL + f"""
SELECT rank, campaign_name AS campaign, daily_budget AS current_budget, new AS recommended_budget,
       CASE WHEN daily_budget > 0 THEN {_r('(new - daily_budget) / daily_budget * 100.0', 1)} END AS change_pct,
       CAST(priority AS INT) AS priority, monthly_revenue_change AS expected_impact FROM budgetplan""",
    "budget_upload": _ALL + f"""
SELECT rank, campaign_id, campaign_name, daily_budget AS current_daily_budget, new AS recommended_daily_budget,
       new - daily_budget AS budget_change,
       CASE WHEN daily_budget > 0 THEN {_r('(new - daily_budget) / daily_budget * 100.0', 1)} END AS change_pct,
       CASE kase WHEN 'pause' THEN 'pause' WHEN 'cut' THEN 'decrease' ELSE 'increase' END AS action,
       CAST(priority AS INT) AS priority, rationale, monthly_revenue_change AS expected_monthly_revenue_impact FROM budgetplan""",
})

_IMPACT = _ALL + "," + TERMS + "," + MERGED + """,
impact AS (SELECT (SELECT coalesce(sum(revenue_change), 0.0) FROM bidrecs)
                  + (SELECT coalesce(sum(monthly_revenue_change), 0.0) FROM budgetplan) AS revenue_increase,
                  (SELECT coalesce(sum(wasted_spend), 0.0) FROM negrecs) AS spend_savings, 0.0::DOUBLE AS roas_improvement)"""

ORACLES.update({
    "expected_impact": _IMPACT + " SELECT * FROM impact",
    "revenue_impact_forecast": _IMPACT + """,
wk AS (SELECT CAST(w AS INT) AS week, revenue_increase / 4 * pow(1.1, w / 4.0) AS weekly_impact FROM impact, range(1, 13) t(w))
SELECT week, weekly_impact, sum(weekly_impact) OVER (ORDER BY week) AS cumulative_revenue FROM wk""",
})


_XREF = """
xref AS (
  SELECT 'keyword' AS entity, k.row_id, k.campaign_id AS key, 'warning' AS severity, 'unknown_campaign' AS rule
  FROM keywords k WHERE k.campaign_id <> ''
   AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = k.campaign_id)
  UNION ALL
  SELECT 'search_term', t.row_id, t.campaign_id, 'warning', 'unknown_campaign'
  FROM terms t WHERE t.campaign_id <> ''
   AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = t.campaign_id)
  UNION ALL
  SELECT 'search_term', t.row_id, t.keyword_id, 'warning', 'unknown_keyword'
  FROM terms t WHERE t.keyword_id <> ''
   AND NOT EXISTS (SELECT 1 FROM keywords k WHERE k.keyword_id = t.keyword_id))"""


PARTIAL_ORACLES["validate_cross_references"] = _with(CAMPAIGNS_LOADED, KEYWORDS, TERMS, _XREF) + " SELECT * FROM xref"


def _findings_body(name: str) -> str:
    """The rule rows of a findings statement, as a sub-select."""
    return PARTIAL_ORACLES[name].split("\nSELECT ", 1)[1]


ORACLES["validation_report"] = _with(CAMPAIGNS_LOADED, KEYWORDS, TERMS, PRODUCTS, _XREF) + """,
m_kw AS (SELECT *, row_number() OVER (PARTITION BY keyword_id ORDER BY row_id) > 1 AS rep FROM keywords),
f AS (
  SELECT """ + _findings_body("validate_campaigns") + """
  UNION ALL SELECT """ + _findings_body("validate_keywords").replace("FROM m,", "FROM m_kw,") + """
  UNION ALL SELECT """ + _findings_body("validate_search_terms") + """
  UNION ALL SELECT """ + _findings_body("validate_products") + """
  UNION ALL SELECT * FROM xref)
SELECT entity, severity, rule, CAST(count(*) AS BIGINT) AS findings FROM f GROUP BY entity, severity, rule"""

ORACLES["load_keyword_targeting"] = f"""
SELECT CAST(row_id AS BIGINT) AS row_id, campaign_id, ad_group_name, targeting_type, targeting, state,
       {_money('bid')} AS bid, {_count('impressions')} AS impressions, {_count('clicks')} AS clicks,
       {_money('spend')} AS spend
FROM keyword_targeting"""
