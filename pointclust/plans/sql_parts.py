"""Shared pieces of the DuckDB statements that state what the jobs return.

Each job module keeps the full statement for its own result beside its code; these are the common
CTEs they are written from: usable points, current labels and labelled rows.
"""

# Usable survey points: repeats once, both coordinates finite.
USABLE_POINTS = """usable AS (
    SELECT DISTINCT point_id AS pk_col, x_val, y_val, upper(trim(site_code)) AS site_code, person_role
    FROM survey_points WHERE isfinite(x_val) AND isfinite(y_val))"""

# Current label per (scheme, point_id): latest assigned_at, ties to the larger label_id.
CURRENT_LABELS = """cur AS (
    SELECT scheme, point_id, clust_id, label_rows FROM (
        SELECT scheme, point_id, clust_id,
               count(*) OVER (PARTITION BY scheme, point_id) AS label_rows,
               row_number() OVER (PARTITION BY scheme, point_id ORDER BY assigned_at DESC, label_id DESC) AS rn
        FROM segment_labels) WHERE rn = 1)"""

# Current labels joined to survey points (repeats once); rows keep NULL labels and bad coordinates.
LABELLED = CURRENT_LABELS + """,
pts AS (SELECT DISTINCT point_id, x_val, y_val, site_code, person_role FROM survey_points),
lab AS (SELECT c.scheme, c.point_id AS pk_col, c.clust_id, p.x_val, p.y_val, p.site_code, p.person_role
        FROM cur c JOIN pts p ON c.point_id = p.point_id),
scored AS (SELECT * FROM lab WHERE clust_id IS NOT NULL AND isfinite(x_val) AND isfinite(y_val))"""

# Role rule: trimmed, case-insensitive Teacher, Girl or Boy; anything else is unknown.
ROLE = """CASE lower(trim(person_role)) WHEN 'teacher' THEN 'Teacher' WHEN 'girl' THEN 'Girl'
          WHEN 'boy' THEN 'Boy' END"""

# Per point and neighbouring cluster of the same scheme: total distance and count.
SCHEME_PAIR_SUMS = LABELLED + """,
pair AS (
    SELECT a.scheme, a.pk_col, a.clust_id, b.clust_id AS other,
           sum(sqrt((a.x_val - b.x_val) * (a.x_val - b.x_val) + (a.y_val - b.y_val) * (a.y_val - b.y_val))) AS sd,
           count(*) AS n
    FROM scored a JOIN scored b ON a.scheme = b.scheme
    GROUP BY a.scheme, a.pk_col, a.clust_id, b.clust_id)"""

# Per point: a (self included), b and the nearest other cluster, s.
SCHEME_SAMPLES = SCHEME_PAIR_SUMS + """,
nearest AS (
    SELECT scheme, pk_col, other AS other_id, sd / n AS b FROM (
        SELECT *, row_number() OVER (PARTITION BY scheme, pk_col ORDER BY sd / n, other) AS rn
        FROM pair WHERE other <> clust_id) WHERE rn = 1),
own AS (SELECT scheme, pk_col, clust_id, sd, n, sd / n AS a FROM pair WHERE other = clust_id),
samples AS (
    SELECT o.scheme, o.pk_col, o.clust_id, o.a, n.b, n.other_id, o.sd, o.n,
           CASE WHEN n.b IS NULL THEN NULL WHEN o.a = 0 AND n.b = 0 THEN 0.0
                ELSE (n.b - o.a) / greatest(o.a, n.b) END AS s
    FROM own o LEFT JOIN nearest n ON o.scheme = n.scheme AND o.pk_col = n.pk_col)"""

# k per scheme: distinct non-NULL labels among labelled rows, before the coordinate filter.
SCHEME_K = """schemes AS (SELECT DISTINCT scheme FROM segment_labels),
kk AS (SELECT s.scheme, coalesce(count(DISTINCT l.clust_id), 0) AS k
       FROM schemes s LEFT JOIN lab l ON s.scheme = l.scheme GROUP BY s.scheme)"""

# The md5 hash u(text) in [0, 1) used for reproducible draws.
def unit_hash_sql(text_expr: str) -> str:
    return f"(('0x' || substr(md5({text_expr}), 1, 8))::BIGINT / 4294967296.0)"
