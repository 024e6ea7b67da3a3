"""DuckDB statements stating what the jobs return, used to test them.

Each statement runs over the store tables registered as views under their
table names. They label by explicit point-centroid pairs and window
arg-mins, a plan independent of the Spark jobs, and the tests compare every
job with its statement. Jobs whose result is iterative (k-means), sampled or
approximate have no statement here; their tests use other checks.
"""

from __future__ import annotations

FLT_MAX_SQL = "3.4028234663852886e38"

# Shared steps: check every codebook, pick each collection's active one and
# keep its centroids when it is usable.
ACTIVE_CODEBOOK_SQL = """
cb AS (
  SELECT b.codebook_id, min(b.collection_id) AS collection_id, min(b.version) AS version,
         min(lower(trim(b.status))) AS status, count(*) AS k,
         bool_or(b.centroid IS NULL) AS null_centroid,
         bool_or(coalesce(list_contains(list_transform(b.centroid, lambda x: x IS NULL), true),
                          false)) AS null_element,
         bool_or(coalesce(c.dim IS NULL OR len(b.centroid) <> c.dim, false)) AS wrong_length,
         count(*) > count(DISTINCT b.cluster_id) AS duplicate_cluster_id,
         min(b.cluster_id) < 0 AS negative_cluster_id
  FROM codebooks b LEFT JOIN collections c USING (collection_id)
  GROUP BY b.codebook_id
),
active AS (
  SELECT collection_id, codebook_id, version, k,
         NOT (null_centroid OR null_element OR wrong_length OR duplicate_cluster_id
              OR negative_cluster_id) AS usable
  FROM cb WHERE status = 'active'
  QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY version DESC, codebook_id DESC) = 1
),
cents AS (
  SELECT a.collection_id, b.codebook_id, b.cluster_id, b.centroid
  FROM active a JOIN codebooks b USING (codebook_id) WHERE a.usable
)
"""


def dist_sql(a: str, b: str, precision: str = "float64") -> str:
    """Sum of (a_i - b_i)^2 in ascending dimension order; null when lengths differ."""
    if precision == "float64":
        term = f"({a}[i]::DOUBLE - {b}[i]::DOUBLE) * ({a}[i]::DOUBLE - {b}[i]::DOUBLE)"
    else:
        term = f"({a}[i] - {b}[i]) * ({a}[i] - {b}[i])"
    return (f"CASE WHEN len({a}) = len({b}) THEN list_reduce(list_transform("
            f"range(1, len({a}) + 1), lambda i: {term}), lambda x, y: x + y) END")


NULL_FREE = "NOT list_contains(list_transform({v}, lambda e: e IS NULL), true)"
FINITE = "NOT list_contains(list_transform({v}, lambda e: isnan(e) OR isinf(e)), true)"


def labels_cte(points: str = "point_vectors", precision: str = "float64",
               centroids: str = "cents") -> str:
    """CTEs ``pts`` (rows with a row id) and ``labels`` (every row with its label)."""
    bound = FLT_MAX_SQL if precision == "float64" else f"CAST({FLT_MAX_SQL} AS FLOAT)"
    return f"""
pts AS MATERIALIZED (
  SELECT p.*, row_number() OVER () AS rid, c.dim
  FROM {points} p LEFT JOIN collections c USING (collection_id)
),
pairs AS (
  SELECT p.rid, x.cluster_id, {dist_sql('p.features', 'x.centroid', precision)} AS d
  FROM pts p JOIN {centroids} x USING (collection_id)
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim AND {NULL_FREE.format(v='p.features')}
),
best AS (
  SELECT rid, cluster_id, d::DOUBLE AS sq_dist FROM pairs WHERE d < {bound}
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d, cluster_id) = 1
),
labels AS MATERIALIZED (
  SELECT p.*, CASE WHEN a.usable THEN a.codebook_id END AS codebook_id,
         coalesce(b.cluster_id, -1)::INTEGER AS cluster_id, b.sq_dist
  FROM pts p LEFT JOIN active a USING (collection_id) LEFT JOIN best b USING (rid)
),
dlabels AS (
  SELECT * FROM labels QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY rid) = 1
)"""


BASE = "WITH " + ACTIVE_CODEBOOK_SQL + ",\n" + labels_cte()

NEAREST_ACTIVE_LABELS = BASE + """
SELECT point_id, collection_id, codebook_id, cluster_id, sq_dist FROM labels"""

STORED_ASSIGNMENTS = BASE + """
SELECT point_id, collection_id, cluster_id FROM labels"""

FLOAT_LABELS = "WITH " + ACTIVE_CODEBOOK_SQL + ",\n" + labels_cte(precision="float32") + """
SELECT point_id, cluster_id, sq_dist FROM labels"""

DRAFT_CODEBOOK_LABELS = "WITH " + ACTIVE_CODEBOOK_SQL + """,
draft AS (
  SELECT collection_id, codebook_id, true AS usable FROM cb
  WHERE collection_id = 'catalog-main' AND version = 9
    AND NOT (null_centroid OR null_element OR wrong_length OR duplicate_cluster_id
             OR negative_cluster_id)
  QUALIFY row_number() OVER (ORDER BY codebook_id DESC) = 1
),
dcents AS (SELECT d.collection_id, b.cluster_id, b.centroid FROM draft d
           JOIN codebooks b USING (codebook_id)),
hot AS (SELECT * FROM point_vectors WHERE collection_id = 'catalog-main'),
""" + labels_cte(points="hot", centroids="dcents") + """
SELECT point_id, cluster_id, sq_dist FROM labels"""

PAIR_DISTANCES = BASE + f""",
dp AS (SELECT * FROM point_vectors QUALIFY row_number() OVER (PARTITION BY point_id) = 1)
SELECT p.point_id, x.cluster_id, {dist_sql('p.features', 'x.centroid')} AS sq_dist
FROM dp p JOIN cents x USING (collection_id)"""

DISTINCT_LABELS = BASE + """
SELECT point_id, cluster_id, sq_dist FROM dlabels"""

PRECISION_DISAGREEMENTS = "WITH " + ACTIVE_CODEBOOK_SQL + ",\n" + labels_cte() + """,
f_pts AS MATERIALIZED (
  SELECT p.*, row_number() OVER () AS rid, c.dim
  FROM point_vectors p LEFT JOIN collections c USING (collection_id)
),
f_pairs AS (
  SELECT p.rid, x.cluster_id, """ + dist_sql("p.features", "x.centroid", "float32") + f""" AS d
  FROM f_pts p JOIN cents x USING (collection_id)
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim AND {NULL_FREE.format(v='p.features')}
),
f_best AS (
  SELECT rid, cluster_id FROM f_pairs WHERE d < CAST({FLT_MAX_SQL} AS FLOAT)
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d, cluster_id) = 1
),
f_labels AS (
  SELECT p.point_id, coalesce(b.cluster_id, -1) AS cluster_float
  FROM f_pts p LEFT JOIN f_best b USING (rid)
  QUALIFY row_number() OVER (PARTITION BY p.point_id) = 1
)
SELECT d.point_id, d.collection_id, f.cluster_float, d.cluster_id AS cluster_double
FROM dlabels d JOIN f_labels f USING (point_id)
WHERE f.cluster_float <> d.cluster_id"""

CLUSTER_SIZES = BASE + """,
counts AS (SELECT collection_id, cluster_id, count(*) AS points FROM labels GROUP BY ALL),
keys AS (SELECT collection_id, cluster_id FROM cents
         UNION SELECT collection_id, cluster_id FROM counts WHERE cluster_id = -1)
SELECT k.collection_id, CASE WHEN a.usable THEN a.codebook_id END AS codebook_id, k.cluster_id,
       coalesce(c.points, 0) AS points
FROM keys k LEFT JOIN counts c USING (collection_id, cluster_id)
LEFT JOIN active a USING (collection_id)"""

CLUSTER_INERTIA = BASE + """
SELECT collection_id, cluster_id, count(*) AS points, sum(sq_dist) AS inertia,
       sum(sq_dist) / count(*) AS mean_sq_dist
FROM dlabels WHERE cluster_id >= 0 GROUP BY ALL"""

CODEBOOK_COVERAGE = BASE + """,
c AS (SELECT collection_id, count(*) AS n, count(*) FILTER (WHERE cluster_id = -1) AS u
      FROM labels GROUP BY ALL)
SELECT k.collection_id, coalesce(c.n, 0) AS rows, coalesce(c.u, 0) AS unlabelled,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.u / c.n END AS unlabelled_share
FROM collections k LEFT JOIN c USING (collection_id)"""

COLLECTION_CLUSTER_DAILY = BASE + """,
d AS (SELECT collection_id, CAST(event_time AS DATE) AS event_date, cluster_id,
             count(*) AS points FROM labels GROUP BY ALL)
SELECT *, points / sum(points) OVER (PARTITION BY collection_id, event_date) AS share FROM d"""

CLUSTER_REPRESENTATIVES = BASE + """
SELECT collection_id, cluster_id, point_id, item_key, sq_dist FROM dlabels WHERE cluster_id >= 0
QUALIFY row_number() OVER (PARTITION BY collection_id, cluster_id ORDER BY sq_dist, point_id) = 1"""

DISTANCE_OUTLIERS = BASE + """,
r AS (SELECT collection_id, cluster_id,
             row_number() OVER (PARTITION BY collection_id, cluster_id
                                ORDER BY sq_dist DESC, point_id) AS rank, point_id, sq_dist
      FROM dlabels WHERE cluster_id >= 0)
SELECT collection_id, cluster_id, rank::INTEGER AS rank, point_id, sq_dist FROM r WHERE rank <= 10"""

DISTANCE_HISTOGRAM = BASE + """
SELECT collection_id, CASE WHEN sq_dist = 0 THEN -999 ELSE floor(log10(sq_dist)) END::INTEGER
       AS bucket, count(*) AS points
FROM dlabels WHERE cluster_id >= 0 GROUP BY ALL"""

# Every eligible distance of every distinct usable point, ranked.
RANKED = BASE + f""",
dp AS (SELECT p.*, c.dim FROM point_vectors p LEFT JOIN collections c USING (collection_id)
       QUALIFY row_number() OVER (PARTITION BY point_id) = 1),
ranked AS (
  SELECT p.point_id, p.collection_id, x.cluster_id, {dist_sql('p.features', 'x.centroid')} AS d,
         row_number() OVER (PARTITION BY p.point_id ORDER BY d, x.cluster_id) AS rank
  FROM dp p JOIN cents x USING (collection_id)
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim
    AND {NULL_FREE.format(v='p.features')} AND d < {FLT_MAX_SQL}
)"""

TOP_K_NEAREST = RANKED + """
SELECT point_id, rank::INTEGER AS rank, cluster_id, d AS sq_dist FROM ranked WHERE rank <= 3"""

TIED_POINTS = RANKED + """,
m AS (SELECT point_id, min(d) AS md FROM ranked GROUP BY ALL)
SELECT r.point_id, any_value(r.collection_id) AS collection_id, min(r.cluster_id) AS cluster_id,
       count(*)::INTEGER AS tied, any_value(m.md) AS sq_dist
FROM ranked r JOIN m USING (point_id) WHERE r.d = m.md GROUP BY r.point_id HAVING count(*) >= 2"""

SECOND_NEAREST_MARGIN = RANKED + """
SELECT a.point_id, a.cluster_id, b.cluster_id AS second_cluster_id, b.d - a.d AS margin
FROM ranked a JOIN ranked b ON a.point_id = b.point_id AND a.rank = 1 AND b.rank = 2"""

SIMPLIFIED_SILHOUETTE = RANKED + """,
s AS (
  SELECT a.collection_id, sqrt(a.d) AS a, sqrt(b.d) AS b
  FROM ranked a JOIN ranked b ON a.point_id = b.point_id AND a.rank = 1 AND b.rank = 2
  JOIN active k ON k.collection_id = a.collection_id AND k.usable AND k.k >= 2
)
SELECT collection_id, count(*) AS points,
       avg(CASE WHEN a = 0 AND b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM s GROUP BY ALL"""

CENTROID_SEPARATION = "WITH " + ACTIVE_CODEBOOK_SQL + f""",
ub AS (SELECT b.* FROM codebooks b JOIN cb USING (codebook_id)
       WHERE NOT (cb.null_centroid OR cb.null_element OR cb.wrong_length
                  OR cb.duplicate_cluster_id OR cb.negative_cluster_id))
SELECT a.codebook_id, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
       {dist_sql('a.centroid', 'b.centroid')} AS sq_dist
FROM ub a JOIN ub b ON a.codebook_id = b.codebook_id AND a.cluster_id < b.cluster_id"""

V1_CTE = """,
v1 AS (
  SELECT collection_id, codebook_id,
         NOT (null_centroid OR null_element OR wrong_length OR duplicate_cluster_id
              OR negative_cluster_id) AS usable
  FROM cb WHERE version = 1
  QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY codebook_id DESC) = 1
),
v1cents AS (SELECT v.collection_id, b.cluster_id, b.centroid FROM v1 v
            JOIN codebooks b USING (codebook_id) WHERE v.usable)"""

CODEBOOK_DRIFT = "WITH " + ACTIVE_CODEBOOK_SQL + V1_CTE + f""",
moved AS (SELECT c.* FROM cents c JOIN active a USING (collection_id) WHERE a.version <> 1),
pairs AS (
  SELECT m.collection_id, m.cluster_id, o.cluster_id AS old, {dist_sql('m.centroid', 'o.centroid')} AS d
  FROM moved m JOIN v1cents o USING (collection_id)
),
best AS (SELECT * FROM pairs WHERE d < {FLT_MAX_SQL}
         QUALIFY row_number() OVER (PARTITION BY collection_id, cluster_id ORDER BY d, old) = 1)
SELECT m.collection_id, m.cluster_id, b.old AS old_cluster, b.d AS shift
FROM moved m LEFT JOIN best b USING (collection_id, cluster_id)"""

TWO_VERSION_LABELS = "WITH " + ACTIVE_CODEBOOK_SQL + V1_CTE + ",\n" + labels_cte() + f""",
moving AS (SELECT a.collection_id FROM active a LEFT JOIN v1 USING (collection_id)
           WHERE v1.codebook_id IS NULL OR v1.codebook_id <> a.codebook_id),
old_pairs AS (
  SELECT p.rid, x.cluster_id, {dist_sql('p.features', 'x.centroid')} AS d
  FROM pts p JOIN v1cents x USING (collection_id)
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim AND {NULL_FREE.format(v='p.features')}
),
old_best AS (SELECT rid, cluster_id FROM old_pairs WHERE d < {FLT_MAX_SQL}
             QUALIFY row_number() OVER (PARTITION BY rid ORDER BY d, cluster_id) = 1),
both_labels AS (
  SELECT l.point_id, l.collection_id, coalesce(o.cluster_id, -1) AS old_cluster,
         l.cluster_id AS new_cluster
  FROM labels l JOIN moving USING (collection_id) LEFT JOIN old_best o USING (rid)
  QUALIFY row_number() OVER (PARTITION BY l.point_id ORDER BY l.rid) = 1
)"""

LABEL_CHANGES = TWO_VERSION_LABELS + """
SELECT * FROM both_labels WHERE old_cluster <> new_cluster"""

TRANSITION_MATRIX = TWO_VERSION_LABELS + """
SELECT collection_id, old_cluster, new_cluster, count(*) AS points FROM both_labels GROUP BY ALL"""

PROBLEM_SQL = f"""CASE WHEN p.features IS NULL THEN 'null_vector'
  WHEN c.dim IS NULL OR len(p.features) <> c.dim THEN 'wrong_length'
  WHEN NOT ({NULL_FREE.format(v='p.features')}) THEN 'null_element'
  WHEN NOT ({FINITE.format(v='p.features')}) THEN 'not_finite' END"""

VALIDATE_POINTS = f"""
SELECT p.point_id, p.collection_id, p.item_key, len(p.features)::INTEGER AS length,
       {PROBLEM_SQL} AS reason
FROM point_vectors p LEFT JOIN collections c USING (collection_id)
WHERE {PROBLEM_SQL} IS NOT NULL"""

QUARANTINE_COUNTS = f"""
WITH r AS (SELECT p.collection_id, {PROBLEM_SQL} AS reason
           FROM point_vectors p LEFT JOIN collections c USING (collection_id))
SELECT k.collection_id, count(r.collection_id) FILTER (WHERE r.reason IS NULL) AS valid_rows,
       count(r.collection_id) FILTER (WHERE r.reason IS NOT NULL) AS quarantined_rows
FROM collections k LEFT JOIN r USING (collection_id) GROUP BY k.collection_id"""

INVALID_RATE_DAILY = f"""
SELECT p.collection_id, CAST(p.ingested_at AS DATE) AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE {PROBLEM_SQL} IS NOT NULL) AS invalid_rows,
       count(*) FILTER (WHERE {PROBLEM_SQL} IS NOT NULL) / count(*) AS invalid_share
FROM point_vectors p LEFT JOIN collections c USING (collection_id) GROUP BY ALL"""

DIMENSION_MISMATCH = """
WITH d AS (SELECT * FROM point_vectors QUALIFY row_number() OVER (PARTITION BY point_id) = 1)
SELECT d.collection_id, len(d.features)::INTEGER AS length, count(*) AS points,
       any_value(c.dim) AS expected, coalesce(len(d.features) = any_value(c.dim), false) AS matches
FROM d LEFT JOIN collections c USING (collection_id) GROUP BY d.collection_id, len(d.features)"""

LATE_ARRIVALS = """
WITH d AS (SELECT point_id, collection_id,
                  trunc((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000)::BIGINT AS s
           FROM point_vectors QUALIFY row_number() OVER (PARTITION BY point_id) = 1)
SELECT point_id, collection_id, s AS lateness_seconds,
       CASE WHEN s > 0 THEN 'late' ELSE 'early' END AS kind
FROM d WHERE s > 3600 OR s < 0"""

DEDUPE_POINTS = """
SELECT DISTINCT * FROM point_vectors"""

WIDE_POINTS_DEDUPE = """
SELECT DISTINCT * FROM wide_points"""

LATEST_POINT_PER_ITEM = """
SELECT item_key, point_id, collection_id, features, ingested_at,
       count(DISTINCT point_id) OVER (PARTITION BY item_key) AS versions
FROM point_vectors
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY ingested_at DESC, point_id DESC) = 1"""

ITEM_MOVES = f"""
WITH d AS (SELECT * FROM point_vectors QUALIFY row_number() OVER (PARTITION BY point_id) = 1),
v AS (SELECT point_id, features,
             lag(point_id) OVER w AS prev_point_id, lag(features) OVER w AS prev
      FROM d WINDOW w AS (PARTITION BY item_key ORDER BY ingested_at, point_id))
SELECT point_id, prev_point_id,
       CASE WHEN features IS NULL OR prev IS NULL THEN NULL
            ELSE {dist_sql('features', 'prev')} END AS sq_dist
FROM v WHERE prev_point_id IS NOT NULL"""

VALIDATE_CODEBOOKS = "WITH " + ACTIVE_CODEBOOK_SQL + """
SELECT codebook_id, collection_id, version, status, k::INTEGER AS k,
       problem IS NULL AS usable, problem
FROM (SELECT *, CASE WHEN null_centroid THEN 'null_centroid' WHEN null_element THEN 'null_element'
        WHEN wrong_length THEN 'wrong_length' WHEN duplicate_cluster_id THEN 'duplicate_cluster_id'
        WHEN negative_cluster_id THEN 'negative_cluster_id' END AS problem FROM cb)"""

SELECT_ACTIVE = "WITH " + ACTIVE_CODEBOOK_SQL + """
SELECT c.collection_id, a.codebook_id, a.version, a.k::INTEGER AS k
FROM collections c LEFT JOIN active a USING (collection_id)"""

FEED_DEDUPE = """
SELECT DISTINCT * FROM vector_feed"""

FEED_PROBLEM = f"""CASE WHEN lower(trim(f.op)) NOT IN ('upsert', 'delete') THEN 'unknown_op'
  WHEN c.dim IS NULL THEN 'unknown_collection'
  WHEN lower(trim(f.op)) = 'upsert' AND (f.features IS NULL OR len(f.features) <> c.dim
       OR NOT ({NULL_FREE.format(v='f.features')}) OR NOT ({FINITE.format(v='f.features')}))
  THEN 'bad_vector' END"""

FEED_QUARANTINE = f"""
WITH f AS (SELECT DISTINCT * FROM vector_feed)
SELECT f.feed_seq, f.item_key, {FEED_PROBLEM} AS reason
FROM f LEFT JOIN collections c USING (collection_id) WHERE {FEED_PROBLEM} IS NOT NULL"""

LATEST_ITEM = """
latest AS (SELECT item_key, point_id, collection_id, features FROM point_vectors
           QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY ingested_at DESC,
                                      point_id DESC) = 1)"""

FEED_COLLECTION_MOVES = "WITH " + LATEST_ITEM + """,
f AS (SELECT DISTINCT feed_seq, item_key, collection_id, op FROM vector_feed)
SELECT f.feed_seq, f.item_key, l.collection_id AS old_collection, f.collection_id AS new_collection
FROM f JOIN latest l USING (item_key)
WHERE lower(trim(f.op)) = 'upsert' AND l.collection_id <> f.collection_id"""

APPLY_FEED_UPSERTS = "WITH " + LATEST_ITEM + """,
f AS (SELECT DISTINCT feed_seq, item_key, collection_id, lower(trim(op)) AS op, features
      FROM vector_feed WHERE lower(trim(op)) IN ('upsert', 'delete')),
lastf AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY item_key
                                                      ORDER BY feed_seq DESC) = 1)
SELECT item_key,
       CASE WHEN f.item_key IS NULL THEN l.collection_id ELSE f.collection_id END AS collection_id,
       CASE WHEN f.item_key IS NULL THEN l.features ELSE f.features END AS features,
       CASE WHEN f.item_key IS NULL THEN 'point' ELSE 'feed' END AS source,
       CASE WHEN f.item_key IS NULL THEN l.point_id ELSE f.feed_seq END AS version_id
FROM latest l FULL OUTER JOIN lastf f USING (item_key)
WHERE f.item_key IS NULL OR f.op = 'upsert'"""

AS_POINTS = """
SELECT point_id, collection_id, [f0, f1, f2, f3, f4, f5, f6, f7] AS features FROM wide_points"""

VECTORS_TO_COLUMNS = """
SELECT p.point_id, len(p.features)::INTEGER AS length,
       p.features[1] AS f0, p.features[2] AS f1, p.features[3] AS f2, p.features[4] AS f3,
       p.features[5] AS f4, p.features[6] AS f5, p.features[7] AS f6, p.features[8] AS f7
FROM point_vectors p JOIN collections c USING (collection_id) WHERE c.dim = 8"""

COLUMN_LABELS = "WITH " + ACTIVE_CODEBOOK_SQL + """,
wp AS (SELECT point_id, collection_id, [f0, f1, f2, f3, f4, f5, f6, f7] AS features
       FROM wide_points),
""" + labels_cte(points="wp") + """
SELECT point_id, collection_id, cluster_id, sq_dist FROM labels"""

BALANCED_CHUNKS_CTE = """
chunked AS (
  SELECT x.*, CASE WHEN pos < r * (b + 1) THEN pos // (b + 1)
                   ELSE r + (pos - r * (b + 1)) // b END AS chunk_id
  FROM (SELECT p.*, c.chunk_count,
               row_number() OVER (PARTITION BY p.collection_id ORDER BY p.point_id) - 1 AS pos,
               count(*) OVER (PARTITION BY p.collection_id) // c.chunk_count AS b,
               count(*) OVER (PARTITION BY p.collection_id) % c.chunk_count AS r
        FROM {points} p JOIN collections c USING (collection_id)) x
),
positioned AS (
  SELECT *, pos - CASE WHEN chunk_id < r THEN chunk_id * (b + 1)
                       ELSE r * (b + 1) + (chunk_id - r) * b END AS chunk_pos
  FROM chunked
)"""

BALANCED_CHUNKS = "WITH " + BALANCED_CHUNKS_CTE.format(points="point_vectors") + """
SELECT point_id, collection_id, chunk_id::INTEGER AS chunk_id, chunk_pos::BIGINT AS chunk_pos
FROM positioned"""

HOT_ROWS = """
hot AS (SELECT point_id, collection_id, features, 4 AS chunk_count FROM point_vectors
        WHERE collection_id = 'catalog-main' AND len(features) = 8
        QUALIFY row_number() OVER (PARTITION BY point_id) = 1),
hot_chunked AS (
  SELECT x.*, CASE WHEN pos < r * (b + 1) THEN pos // (b + 1)
                   ELSE r + (pos - r * (b + 1)) // b END AS chunk_id
  FROM (SELECT h.*, row_number() OVER (ORDER BY point_id) - 1 AS pos,
               count(*) OVER () // 4 AS b, count(*) OVER () % 4 AS r FROM hot h) x
),
hot_pos AS (
  SELECT *, pos - CASE WHEN chunk_id < r THEN chunk_id * (b + 1)
                       ELSE r * (b + 1) + (chunk_id - r) * b END AS chunk_pos
  FROM hot_chunked
)"""

TRANSPOSE_CHUNKS = "WITH " + HOT_ROWS + """
SELECT chunk_id::INTEGER AS chunk_id, (g.i - 1)::INTEGER AS dim, chunk_pos::INTEGER AS chunk_pos,
       features[g.i] AS value
FROM hot_pos, (SELECT unnest(range(1, 9)) AS i) g"""

UNTRANSPOSE_CHUNKS = "WITH " + HOT_ROWS + """
SELECT point_id, features FROM hot_pos"""

CHUNKED_LABELS = BASE + ",\n" + BALANCED_CHUNKS_CTE.format(points="pts") + """
SELECT l.point_id, l.collection_id, p.chunk_id::INTEGER AS chunk_id,
       p.chunk_pos::BIGINT AS chunk_pos, l.cluster_id, l.sq_dist
FROM labels l JOIN positioned p USING (rid)"""

CLEAN_LABELS_CTE = """
norm AS (SELECT point_id, annotator, nullif(lower(nfc_normalize(trim(class_label))), '') AS label
         FROM point_classes),
norm_ok AS (SELECT * FROM norm WHERE label IS NOT NULL),
clean AS (SELECT point_id, min(label) AS class_label,
                 count(DISTINCT annotator)::INTEGER AS annotators
          FROM norm_ok GROUP BY point_id HAVING min(label) = max(label))"""

CLEAN_CLASS_LABELS = "WITH " + CLEAN_LABELS_CTE + """
SELECT * FROM clean"""

LABEL_CONFLICTS = "WITH " + CLEAN_LABELS_CTE + """
SELECT point_id, list_sort(list_distinct(list(label))) AS labels,
       count(DISTINCT annotator)::INTEGER AS annotators
FROM norm_ok GROUP BY point_id HAVING count(DISTINCT label) >= 2"""

CLUSTER_PURITY = BASE + ",\n" + CLEAN_LABELS_CTE + """,
j AS (SELECT d.collection_id, d.cluster_id, c.class_label FROM dlabels d
      JOIN clean c USING (point_id) WHERE d.cluster_id >= 0),
per AS (SELECT collection_id, cluster_id, class_label, count(*) AS n FROM j GROUP BY ALL),
tot AS (SELECT collection_id, cluster_id, sum(n) AS labelled FROM per GROUP BY ALL)
SELECT p.collection_id, p.cluster_id, t.labelled, p.class_label AS majority_class,
       p.n / t.labelled AS purity
FROM per p JOIN tot t USING (collection_id, cluster_id)
QUALIFY row_number() OVER (PARTITION BY p.collection_id, p.cluster_id
                           ORDER BY p.n DESC, p.class_label) = 1"""

INCREMENTAL_LABELS = BASE + """
SELECT point_id, cluster_id, sq_dist,
       CASE WHEN ingested_at < TIMESTAMP '2026-04-01 00:00:00' THEN 1 ELSE 2 END AS run
FROM labels"""

STREAM_LABELS = BASE + """
SELECT point_id, collection_id, cluster_id, sq_dist FROM labels"""

STREAM_CLUSTER_SIZES = BASE + """
SELECT collection_id, cluster_id, count(*) AS points FROM labels GROUP BY ALL"""

STREAM_HOURLY = BASE + """
SELECT collection_id, date_trunc('hour', event_time) AS hour, cluster_id, count(*) AS points
FROM labels WHERE ingested_at <= event_time + INTERVAL 6 HOUR GROUP BY ALL"""

STREAM_QUARANTINE = f"""
SELECT p.point_id, p.collection_id, {PROBLEM_SQL} AS reason
FROM point_vectors p LEFT JOIN collections c USING (collection_id)
WHERE {PROBLEM_SQL} IS NOT NULL"""

FEED_LATEST_STATE = """
SELECT item_key, feed_seq, lower(trim(op)) AS op, collection_id,
       CASE WHEN lower(trim(op)) = 'upsert' THEN features END AS features
FROM (SELECT DISTINCT * FROM vector_feed) WHERE lower(trim(op)) IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY feed_seq DESC) = 1"""

FEED_UPSERT_LABELS = "WITH " + ACTIVE_CODEBOOK_SQL + """,
ups AS (SELECT * FROM vector_feed WHERE lower(trim(op)) = 'upsert'),
""" + labels_cte(points="ups") + """
SELECT feed_seq, item_key, collection_id, cluster_id, sq_dist FROM labels"""

LABEL_CHANGE_ALERTS = "WITH " + ACTIVE_CODEBOOK_SQL + ",\n" + LATEST_ITEM + """,
ups AS (SELECT DISTINCT * FROM vector_feed WHERE lower(trim(op)) = 'upsert'),
""" + labels_cte(points="ups") + """,
old_pts AS MATERIALIZED (SELECT l.*, row_number() OVER () AS orid, c.dim
                         FROM latest l LEFT JOIN collections c USING (collection_id)),
old_pairs AS (
  SELECT p.orid, x.cluster_id, """ + dist_sql("p.features", "x.centroid") + f""" AS d
  FROM old_pts p JOIN cents x USING (collection_id)
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim AND {NULL_FREE.format(v='p.features')}
),
old_best AS (SELECT orid, cluster_id FROM old_pairs WHERE d < {FLT_MAX_SQL}
             QUALIFY row_number() OVER (PARTITION BY orid ORDER BY d, cluster_id) = 1),
old_labels AS (SELECT o.item_key, o.collection_id, coalesce(b.cluster_id, -1) AS cluster_id
               FROM old_pts o LEFT JOIN old_best b USING (orid))
SELECT n.feed_seq, n.item_key, o.cluster_id AS old_cluster, n.cluster_id AS new_cluster
FROM labels n JOIN old_labels o USING (item_key)
WHERE o.cluster_id <> n.cluster_id OR o.collection_id <> n.collection_id"""

LABEL_STORE_STALENESS = BASE + """
SELECT d.collection_id, count(*) AS stored_rows,
       sum(CASE WHEN d.codebook_id IS DISTINCT FROM s.codebook_id
                  OR d.cluster_id <> s.cluster_id THEN 1 ELSE 0 END) AS stale_rows,
       sum(CASE WHEN d.codebook_id IS DISTINCT FROM s.codebook_id
                  OR d.cluster_id <> s.cluster_id THEN 1 ELSE 0 END) / count(*) AS stale_share
FROM dlabels d JOIN label_store s USING (point_id)
GROUP BY d.collection_id"""

ENCODER_CLUSTER_MIX = BASE + """
SELECT collection_id, encoder, cluster_id, count(*) AS points,
       count(*) / sum(count(*)) OVER (PARTITION BY collection_id, encoder) AS share
FROM labels GROUP BY collection_id, encoder, cluster_id"""


ITEM_CLUSTER_HISTORY = "WITH " + ACTIVE_CODEBOOK_SQL + """,
changes AS (
  SELECT item_key, event_time, 0 AS feed, point_id AS seq, collection_id, features, false AS gone
  FROM point_vectors
  UNION ALL
  SELECT item_key, event_time, 1, feed_seq, collection_id, features, lower(trim(op)) = 'delete'
  FROM vector_feed WHERE lower(trim(op)) IN ('upsert', 'delete')
),
""" + labels_cte(points="changes") + """,
counted AS (
  SELECT item_key, event_time, gone, CASE WHEN NOT gone THEN collection_id END AS collection_id,
         CASE WHEN NOT gone THEN cluster_id END AS cluster_id
  FROM labels
  QUALIFY row_number() OVER (PARTITION BY item_key, event_time ORDER BY feed DESC, seq DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY event_time)
            - row_number() OVER (PARTITION BY item_key, gone, collection_id, cluster_id
                                 ORDER BY event_time) AS stretch
  FROM counted
),
stretches AS (
  SELECT item_key, gone, collection_id, cluster_id, min(event_time) AS valid_from, count(*) AS changes
  FROM numbered GROUP BY item_key, gone, collection_id, cluster_id, stretch
),
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY item_key ORDER BY valid_from) AS valid_to
  FROM stretches
)
SELECT item_key, valid_from, valid_to, collection_id, cluster_id, changes FROM ended WHERE NOT gone"""

CODEBOOK_SCORES = "WITH " + ACTIVE_CODEBOOK_SQL + f""",
usable AS (
  SELECT * FROM cb WHERE NOT (null_centroid OR null_element OR wrong_length
                              OR duplicate_cluster_id OR negative_cluster_id)
),
pts AS MATERIALIZED (
  SELECT p.point_id, p.collection_id, p.features, c.dim
  FROM point_vectors p LEFT JOIN collections c USING (collection_id)
  QUALIFY row_number() OVER (PARTITION BY point_id) = 1
),
pairs AS (
  SELECT p.point_id, u.codebook_id, b.cluster_id, {dist_sql("p.features", "b.centroid")} AS d
  FROM pts p JOIN usable u USING (collection_id) JOIN codebooks b ON b.codebook_id = u.codebook_id
  WHERE p.features IS NOT NULL AND len(p.features) = p.dim AND {NULL_FREE.format(v='p.features')}
),
best AS (
  SELECT * FROM pairs WHERE d < {FLT_MAX_SQL}
  QUALIFY row_number() OVER (PARTITION BY point_id, codebook_id ORDER BY d, cluster_id) = 1
),
scores AS (
  SELECT codebook_id, count(*) AS labelled, count(DISTINCT cluster_id) AS used, avg(d) AS mean_sq_dist
  FROM best GROUP BY codebook_id
),
totals AS (SELECT collection_id, count(*) AS points FROM pts GROUP BY collection_id)
SELECT u.codebook_id, u.collection_id, u.version, u.k::INTEGER AS k,
       coalesce(s.labelled, 0) AS labelled,
       coalesce(n.points, 0) - coalesce(s.labelled, 0) AS unlabelled,
       (u.k - coalesce(s.used, 0))::INTEGER AS empty_clusters, s.mean_sq_dist,
       s.mean_sq_dist / nullif(r.mean_sq_dist, 0) AS ratio_to_active
FROM usable u LEFT JOIN scores s USING (codebook_id) LEFT JOIN totals n USING (collection_id)
LEFT JOIN active a ON a.collection_id = u.collection_id AND a.usable
LEFT JOIN scores r ON r.codebook_id = a.codebook_id"""
