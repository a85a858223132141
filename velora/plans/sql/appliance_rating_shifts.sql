WITH r AS (SELECT DISTINCT * FROM appliance_reviews),
t AS (SELECT item, "timestamp" AS ts, count(*) AS n, sum(rating) AS s FROM r WHERE rating IS NOT NULL GROUP BY ALL),
c AS (
    SELECT item, ts, sum(n) OVER w - n AS nb, sum(s) OVER w - s AS sb, sum(n) OVER (PARTITION BY item) AS n, sum(s) OVER (PARTITION BY item) AS s
    FROM t WINDOW w AS (PARTITION BY item ORDER BY ts)),
m AS (SELECT item, ts, nb, sb / nb AS mb, n - nb AS na, (s - sb) / (n - nb) AS ma FROM c WHERE nb > 10 AND n - nb > 10),
v AS (SELECT *, nb * na * (ma - mb) ^ 2 AS score FROM m),
b AS (SELECT * FROM v QUALIFY score >= (1 - 1e-9) * max(score) OVER (PARTITION BY item)),
f AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY item ORDER BY ts) = 1)
SELECT item, title, ts AS shifted_at, nb::BIGINT AS reviews_before, mb AS mean_before, na::BIGINT AS reviews_after, ma AS mean_after
FROM f LEFT JOIN (SELECT DISTINCT asin, title FROM appliance_meta) ON asin = item
