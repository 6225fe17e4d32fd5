"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes one query's result over the service tables
registered as views under their own names (``frame_lines``,
``shape_library``, ``signal_samples``, ``topic_records``).  They are written
from the definitions of the results, not from the Spark plans, and serve
as independent checks of the Spark jobs.  Lists are 1-based in DuckDB.
"""

from __future__ import annotations

# Frame lines parsed by the rules of frame_parse, with padded, tapered,
# norm and unit for accepted lines.
_PARSED_LINES = r"""
cleaned AS (
  SELECT file_name, line_no, value,
         regexp_replace(regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '\r$', ''), '\t+$', '') AS c
  FROM frame_lines
),
fields AS (
  SELECT *, list_transform(string_split(c, chr(9)), lambda x: trim(x, ' ')) AS f FROM cleaned
),
checked AS (
  SELECT *, len(f) AS n_fields,
         list_position(list_transform(f, lambda x:
            coalesce(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(x AS DOUBLE)), false)), false) AS first_bad
  FROM fields
),
valued AS (
  SELECT *, CASE WHEN first_bad IS NULL AND n_fields <= 32
                 THEN list_transform(f, lambda x: CAST(x AS DOUBLE)) END AS vals
  FROM checked
),
shaped AS (
  SELECT *,
         list_concat(vals, list_transform(range(32 - len(vals)), lambda i: 0.0::DOUBLE)) AS padded
  FROM valued
),
tapered AS (
  SELECT *, list_transform(range(1, 33), lambda i: padded[i] * pow(sin(pi() * (i - 1) / 31), 2)) AS tapered
  FROM shaped
),
normed AS (
  SELECT *, sqrt(list_sum(list_transform(tapered, lambda x: x * x))) AS norm FROM tapered
),
parsed AS (
  SELECT file_name, line_no, value, n_fields::INT AS n_fields,
         CASE WHEN first_bad IS NOT NULL THEN 'malformed'
              WHEN n_fields > 32 THEN 'too_long'
              WHEN norm = 0 THEN 'flat'
              WHEN n_fields < 32 THEN 'short'
              ELSE 'ok' END AS status,
         CASE WHEN first_bad IS NOT NULL THEN (first_bad - 1)::INT END AS bad_field,
         vals AS samples, padded, tapered, norm,
         CASE WHEN norm > 0 THEN list_transform(tapered, lambda x: x / norm) END AS unit
  FROM normed
),
accepted AS (
  SELECT * FROM parsed WHERE status IN ('ok', 'short', 'flat')
)"""

FRAME_PARSE = "WITH " + _PARSED_LINES + """
SELECT file_name, line_no, status, n_fields,
       CASE WHEN status IN ('ok', 'short', 'flat') THEN samples END AS samples
FROM parsed"""

FRAME_STATUS_COUNTS = "WITH " + _PARSED_LINES + """
SELECT file_name, status, count(*)::BIGINT AS n_lines FROM parsed GROUP BY file_name, status"""

FRAME_REJECTS = "WITH " + _PARSED_LINES + """
SELECT file_name, line_no, status, n_fields,
       CASE WHEN status = 'malformed' THEN bad_field END AS bad_field, value AS raw
FROM parsed WHERE status IN ('malformed', 'too_long')"""

FRAME_PAD = "WITH " + _PARSED_LINES + "\nSELECT file_name, line_no, padded FROM accepted"
FRAME_TAPER = "WITH " + _PARSED_LINES + "\nSELECT file_name, line_no, tapered FROM accepted"
FRAME_NORM = "WITH " + _PARSED_LINES + "\nSELECT file_name, line_no, norm FROM accepted"
FRAME_UNIT = "WITH " + _PARSED_LINES + "\nSELECT file_name, line_no, unit FROM accepted"

INGESTED_FRAMES = "WITH " + _PARSED_LINES + """
SELECT file_name, line_no, status, n_fields AS n_values, padded AS samples FROM accepted"""

# Nearest centre of ecg32-v1 for every accepted line (ties to the lowest cluster).
_NEAREST = _PARSED_LINES + """,
book AS (SELECT cluster, center FROM shape_library WHERE codebook = 'ecg32-v1'),
dists AS (
  SELECT a.file_name, a.line_no, b.cluster,
         list_sum(list_transform(range(1, 33), lambda i: (a.unit[i] - b.center[i]) * (a.unit[i] - b.center[i]))) AS dist2
  FROM accepted a, book b WHERE a.unit IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY dist2, cluster) AS r FROM dists
),
assigned AS (
  SELECT a.*, r.cluster, r.dist2, b.center,
         CASE WHEN b.center IS NULL THEN list_transform(range(32), lambda i: 0.0::DOUBLE)
              ELSE list_transform(b.center, lambda x: x * a.norm) END AS recon
  FROM accepted a
  LEFT JOIN ranked r ON r.file_name = a.file_name AND r.line_no = a.line_no AND r.r = 1
  LEFT JOIN book b ON b.cluster = r.cluster
)"""

NEAREST_CENTER = "WITH " + _NEAREST + "\nSELECT file_name, line_no, cluster, dist2 FROM assigned"
CENTER_LOOKUP = "WITH " + _NEAREST + "\nSELECT file_name, line_no, cluster, center FROM assigned"
FRAME_RECONSTRUCT = "WITH " + _NEAREST + "\nSELECT file_name, line_no, cluster, norm, recon FROM assigned"
FRAME_HALF = "WITH " + _NEAREST + """
SELECT file_name, line_no, padded[1:16] AS columnA, recon[1:16] AS columnB FROM assigned"""
RECONSTRUCTED_LINES = "WITH " + _NEAREST + """
SELECT file_name, line_no, status, cluster AS xValue, padded[1:16] AS columnA, recon[1:16] AS columnB
FROM assigned"""

CODEBOOK_USAGE = "WITH " + _NEAREST + """,
used AS (SELECT cluster, count(*) AS n FROM assigned WHERE status IN ('ok', 'short') GROUP BY cluster),
total AS (SELECT count(*) AS t FROM assigned WHERE status IN ('ok', 'short'))
SELECT b.cluster, coalesce(u.n, 0)::BIGINT AS n_frames, coalesce(u.n, 0) / total.t AS share
FROM book b LEFT JOIN used u ON u.cluster = b.cluster, total"""

CODEBOOK_COST = "WITH " + _PARSED_LINES + """,
books AS (SELECT codebook, cluster, center FROM shape_library WHERE width = 32),
d AS (
  SELECT a.file_name, a.line_no, b.codebook,
         min(list_sum(list_transform(range(1, 33), lambda i: (a.unit[i] - b.center[i]) * (a.unit[i] - b.center[i])))) AS dist2
  FROM accepted a, books b WHERE a.status IN ('ok', 'short')
  GROUP BY a.file_name, a.line_no, b.codebook
)
SELECT codebook, count(*)::BIGINT AS n_frames, sum(dist2) AS total_dist2, sum(dist2) / count(*) AS mean_dist2
FROM d GROUP BY codebook"""

DISTINCT_FRAMES = "WITH " + _PARSED_LINES + """,
norm0 AS (SELECT file_name, line_no, list_transform(padded, lambda x: x + 0.0) AS padded FROM accepted)
SELECT min({'f': file_name, 'l': line_no}).f AS first_file, min({'f': file_name, 'l': line_no}).l AS first_line,
       padded, count(*)::BIGINT AS n_copies
FROM norm0 GROUP BY padded"""

DUPLICATE_FRAME_FILES = """
WITH files AS (
  SELECT file_name, count(*) AS n_lines, list(value ORDER BY line_no) AS vals, list(line_no ORDER BY line_no) AS nos
  FROM frame_lines GROUP BY file_name
),
groups AS (
  SELECT file_name, n_lines, min(file_name) OVER (PARTITION BY vals, nos) AS canonical,
         count(*) OVER (PARTITION BY vals, nos) AS members
  FROM files
)
SELECT file_name, canonical, n_lines::BIGINT AS n_lines FROM groups WHERE members > 1"""

CODEBOOK_CENTERS = """
SELECT codebook, cluster, center, len(center)::INT AS n_values,
       sqrt(list_sum(list_transform(center, lambda x: x * x))) AS length
FROM shape_library"""

CODEBOOK_DUPLICATES = """
SELECT a.codebook, a.cluster AS cluster_a, b.cluster AS cluster_b
FROM shape_library a JOIN shape_library b
  ON a.codebook = b.codebook AND a.cluster < b.cluster AND a.center = b.center"""

CODEBOOK_VALIDATE = """
WITH dups AS (
  SELECT a.codebook, count(*) AS n
  FROM shape_library a JOIN shape_library b
    ON a.codebook = b.codebook AND a.cluster < b.cluster AND a.center = b.center
  GROUP BY a.codebook
),
per AS (
  SELECT codebook, count(*) AS n_centers, min(cluster) AS lo, max(cluster) AS hi,
         count(DISTINCT cluster) AS nd, bool_and(len(center) = width) AS w_ok, count(DISTINCT width) AS nw,
         max(sqrt(list_sum(list_transform(center, lambda x: x * x)))) AS max_length
  FROM shape_library GROUP BY codebook
)
SELECT p.codebook, p.n_centers::BIGINT AS n_centers,
       (p.lo = 0 AND p.hi = p.n_centers - 1 AND p.nd = p.n_centers) AS contiguous,
       (p.w_ok AND p.nw = 1) AS widths_match,
       p.max_length, p.max_length <= 1 + 1e-9 AS lengths_ok,
       coalesce(d.n, 0)::BIGINT AS n_duplicate_pairs,
       (p.lo = 0 AND p.hi = p.n_centers - 1 AND p.nd = p.n_centers) AND (p.w_ok AND p.nw = 1)
         AND p.max_length <= 1 + 1e-9 AS usable
FROM per p LEFT JOIN dups d ON d.codebook = p.codebook"""

CODEBOOK_COMPARE = """
WITH n AS (SELECT cluster, center FROM shape_library WHERE codebook = 'ecg32-v2'),
o AS (SELECT cluster, center FROM shape_library WHERE codebook = 'ecg32-v1'),
d AS (
  SELECT n.cluster AS new_cluster, o.cluster AS old_cluster,
         list_sum(list_transform(range(1, 33), lambda i: (n.center[i] - o.center[i]) * (n.center[i] - o.center[i]))) AS dist2
  FROM n, o
),
r AS (SELECT *, row_number() OVER (PARTITION BY new_cluster ORDER BY dist2, old_cluster) AS k FROM d)
SELECT new_cluster, old_cluster, dist2 FROM r WHERE k = 1"""

# ---------------------------------------------------------------- samples and series

_CURRENT_SAMPLES = """
current AS (
  SELECT series_id, sample_idx,
         arg_max(recorded_at, {'a': arrived_at, 'u': value IS NOT NULL AND NOT isnan(value),
                 'v': CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END, 'r': recorded_at}) AS recorded_at,
         max(arrived_at) AS arrived_at,
         arg_max(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END,
                 {'a': arrived_at, 'u': value IS NOT NULL AND NOT isnan(value),
                  'v': CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END, 'r': recorded_at}) AS value,
         count(*)::BIGINT AS n_rows
  FROM signal_samples GROUP BY series_id, sample_idx
)"""

SAMPLE_LATEST = "WITH " + _CURRENT_SAMPLES + "\nSELECT * FROM current"

_SERIES_FRAMES = _CURRENT_SAMPLES + """,
starts AS (SELECT DISTINCT series_id, sample_idx // 16 AS frame_id FROM current WHERE sample_idx % 16 = 0),
covered AS (
  SELECT s.series_id, s.frame_id, c.sample_idx, c.value, c.recorded_at
  FROM starts s JOIN current c
    ON c.series_id = s.series_id AND c.sample_idx BETWEEN s.frame_id * 16 AND s.frame_id * 16 + 31
),
frames AS (
  SELECT series_id, frame_id, min(recorded_at) FILTER (WHERE sample_idx = frame_id * 16) AS start_at,
         list(value ORDER BY sample_idx) AS samples
  FROM covered GROUP BY series_id, frame_id
  HAVING count(value) = 32
)"""

SERIES_FRAMES = "WITH " + _SERIES_FRAMES + "\nSELECT series_id, frame_id, start_at, samples FROM frames"

_SERIES_SHAPES = _SERIES_FRAMES + """,
tap AS (
  SELECT *, list_transform(range(1, 33), lambda i: samples[i] * pow(sin(pi() * (i - 1) / 31), 2)) AS tapered
  FROM frames
),
nrm AS (SELECT *, sqrt(list_sum(list_transform(tapered, lambda x: x * x))) AS norm FROM tap),
units AS (SELECT *, CASE WHEN norm > 0 THEN list_transform(tapered, lambda x: x / norm) END AS unit FROM nrm),
book AS (SELECT cluster, center FROM shape_library WHERE codebook = 'ecg32-v1'),
d AS (
  SELECT u.series_id, u.frame_id, b.cluster,
         list_sum(list_transform(range(1, 33), lambda i: (u.unit[i] - b.center[i]) * (u.unit[i] - b.center[i]))) AS dist2
  FROM units u, book b WHERE u.unit IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, frame_id ORDER BY dist2, cluster) AS k FROM d),
scored AS (
  SELECT u.series_id, u.frame_id, u.start_at, u.samples, u.tapered, u.norm,
         CASE WHEN u.norm = 0 THEN 'flat' ELSE 'ok' END AS status, r.cluster, r.dist2,
         CASE WHEN b.center IS NULL THEN list_transform(range(32), lambda i: 0.0::DOUBLE)
              ELSE list_transform(b.center, lambda x: x * u.norm) END AS recon
  FROM units u
  LEFT JOIN r ON r.series_id = u.series_id AND r.frame_id = u.frame_id AND r.k = 1
  LEFT JOIN book b ON b.cluster = r.cluster
)"""

SERIES_SHAPES = "WITH " + _SERIES_SHAPES + """
SELECT series_id, frame_id, status, norm, cluster, dist2 FROM scored"""

RESIDUAL_SCORES = "WITH " + _SERIES_SHAPES + """
SELECT series_id, frame_id,
       CASE WHEN status = 'flat' THEN 0.0 ELSE norm * sqrt(greatest(dist2, 0.0)) END AS residual,
       CASE WHEN status = 'flat' THEN NULL ELSE sqrt(greatest(dist2, 0.0)) END AS rel_residual
FROM scored"""

RESIDUAL_ALERTS = "WITH " + _SERIES_SHAPES + """,
ranked AS (
  SELECT series_id, frame_id, start_at, sqrt(greatest(dist2, 0.0)) AS rel_residual,
         row_number() OVER (PARTITION BY series_id ORDER BY dist2) AS k, count(*) OVER (PARTITION BY series_id) AS n
  FROM scored WHERE status = 'ok'
),
limits AS (SELECT series_id, rel_residual AS threshold FROM ranked WHERE k = (99 * n + 99) // 100)
SELECT series_id, frame_id, start_at, rel_residual, threshold
FROM ranked JOIN limits USING (series_id) WHERE rel_residual > threshold"""

HEART_BEATS = "WITH " + _CURRENT_SAMPLES + """,
usable AS (SELECT * FROM current WHERE abs(value) < 3.3),
levels AS (SELECT series_id, min(value) + 0.65 * (max(value) - min(value)) AS level FROM usable GROUP BY series_id),
high AS (SELECT u.* FROM usable u JOIN levels l USING (series_id) WHERE value > level),
beats AS (
  SELECT * FROM high h WHERE NOT EXISTS (
    SELECT 1 FROM high o
    WHERE o.series_id = h.series_id AND abs(epoch_us(o.recorded_at) - epoch_us(h.recorded_at)) <= 200000
      AND (o.value > h.value OR (o.value = h.value AND o.sample_idx < h.sample_idx)))
)
SELECT series_id, sample_idx, recorded_at, value,
       (epoch_us(recorded_at) - lag(epoch_us(recorded_at)) OVER (PARTITION BY series_id ORDER BY recorded_at)) / 1000.0 AS rr_ms
FROM beats"""

WORST_FRAMES = "WITH " + _SERIES_SHAPES + """,
ranked AS (
  SELECT series_id, frame_id, cluster, sqrt(greatest(dist2, 0.0)) AS rel_residual,
         row_number() OVER (PARTITION BY series_id ORDER BY sqrt(greatest(dist2, 0.0)) DESC, frame_id) AS rank
  FROM scored WHERE status = 'ok'
)
SELECT series_id, rank::INT AS rank, frame_id, cluster, rel_residual FROM ranked WHERE rank <= 10"""

CLUSTER_RUNS = "WITH " + _SERIES_SHAPES + """,
ok AS (SELECT series_id, frame_id, cluster FROM scored WHERE status = 'ok'),
flagged AS (
  SELECT *, CASE WHEN lag(frame_id) OVER w = frame_id - 1 AND lag(cluster) OVER w = cluster THEN 0 ELSE 1 END AS brk
  FROM ok WINDOW w AS (PARTITION BY series_id ORDER BY frame_id)
),
grouped AS (SELECT *, sum(brk) OVER (PARTITION BY series_id ORDER BY frame_id) AS g FROM flagged)
SELECT series_id, min(frame_id) AS first_frame, count(*)::BIGINT AS n_frames, any_value(cluster) AS cluster
FROM grouped GROUP BY series_id, g"""

CLUSTER_TRANSITIONS = "WITH " + _SERIES_SHAPES + """,
ok AS (SELECT series_id, frame_id, cluster FROM scored WHERE status = 'ok')
SELECT a.series_id, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*)::BIGINT AS n
FROM ok a JOIN ok b ON a.series_id = b.series_id AND b.frame_id = a.frame_id + 1
GROUP BY a.series_id, a.cluster, b.cluster"""

SERIES_CLUSTER_PROFILE = "WITH " + _SERIES_SHAPES + """,
c AS (SELECT series_id, cluster, count(*) AS n FROM scored WHERE status = 'ok' GROUP BY series_id, cluster)
SELECT series_id, cluster, n::BIGINT AS n_frames, n / sum(n) OVER (PARTITION BY series_id) AS share FROM c"""

SHAPE_DRIFT_DAILY = "WITH " + _SERIES_SHAPES + """,
c AS (
  SELECT CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS day, cluster, count(*) AS n
  FROM scored WHERE status = 'ok' GROUP BY 1, 2
)
SELECT day, cluster, n::BIGINT AS n_frames, n / sum(n) OVER (PARTITION BY day) AS share FROM c"""

OVERLAP_ADD = "WITH " + _SERIES_SHAPES + """
SELECT b.series_id, b.frame_id * 16 + j - 1 AS sample_idx, b.samples[j] AS value,
       (b.recon[j] + a.recon[16 + j]) / (pow(sin(pi() * (j - 1) / 31), 2) + pow(sin(pi() * (15 + j) / 31), 2)) AS redrawn
FROM scored b JOIN scored a ON a.series_id = b.series_id AND a.frame_id = b.frame_id - 1,
     range(1, 17) t(j)"""

SAMPLE_GAPS = """
WITH p AS (SELECT DISTINCT series_id, sample_idx FROM signal_samples),
n AS (SELECT *, lead(sample_idx) OVER (PARTITION BY series_id ORDER BY sample_idx) AS nxt FROM p)
SELECT series_id, sample_idx + 1 AS gap_start, (nxt - sample_idx - 1)::BIGINT AS gap_len
FROM n WHERE nxt - sample_idx > 1"""

SAMPLE_LATE_ROWS = """
SELECT series_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(recorded_at) > 60000000)::BIGINT AS n_late,
       max(epoch_us(arrived_at) - epoch_us(recorded_at))::BIGINT AS max_delay_us
FROM signal_samples GROUP BY series_id"""

SAMPLE_SATURATION = "WITH " + _CURRENT_SAMPLES + """
SELECT series_id, count(*)::BIGINT AS n_samples, count(*) FILTER (WHERE abs(value) >= 3.3)::BIGINT AS n_saturated,
       count(*) FILTER (WHERE abs(value) >= 3.3) / count(*) AS share
FROM current WHERE value IS NOT NULL GROUP BY series_id"""

SERIES_SUMMARY = "WITH " + _CURRENT_SAMPLES + """,
ext AS (
  SELECT series_id, count(*)::BIGINT AS n_samples, min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
         min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null
  FROM current GROUP BY series_id
),
leads AS (
  SELECT series_id, upper(trim(lead)) AS lead, count(*) AS n FROM signal_samples
  WHERE lead IS NOT NULL AND trim(lead) <> '' GROUP BY 1, 2
),
top AS (
  SELECT series_id, lead FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY n DESC, lead) AS k FROM leads) WHERE k = 1
),
steps AS (
  SELECT a.series_id, epoch_us(b.recorded_at) - epoch_us(a.recorded_at) AS d
  FROM current a JOIN current b ON a.series_id = b.series_id AND b.sample_idx = a.sample_idx + 1
),
rates AS (
  SELECT series_id, round(1e6 / quantile_disc(d, 0.5))::INT AS rate_hz FROM steps GROUP BY series_id
)
SELECT e.*, t.lead, r.rate_hz
FROM ext e LEFT JOIN top t ON t.series_id = e.series_id LEFT JOIN rates r ON r.series_id = e.series_id"""

# ---------------------------------------------------------------- topic records

_DISTINCT_RECORDS = """
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)"""

TOPIC_DEDUP = "WITH " + _DISTINCT_RECORDS + """
SELECT topic, "partition", min("offset") AS "offset", key, value, count(*)::BIGINT AS n_copies
FROM recs GROUP BY topic, "partition", key, value"""

TOPIC_CLOCK_SKEW = "WITH " + _DISTINCT_RECORDS + """,
w AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM recs
)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp"))::BIGINT AS behind_us
FROM w WHERE "timestamp" < prior_max"""

TOPIC_TOTAL_COUNT = "WITH " + _DISTINCT_RECORDS + """
SELECT count(*)::BIGINT AS n_records, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS n_null_keys
FROM recs WHERE topic IN ('ecg-in-a', 'ecg-in-b')"""

TOPIC_SUBSCRIBE = "WITH " + _DISTINCT_RECORDS + """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM recs WHERE topic IN ('ecg-in-a', 'ecg-in-b')"""

TOPIC_STREAM_SINK = "WITH " + _DISTINCT_RECORDS + """
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, key, value
FROM recs WHERE value IS NOT NULL AND topic IN ('ecg-in-a', 'ecg-in-b')"""
