"""DuckDB reference SQL for the expected results of the benchmark queries and trial-log reports."""

PAID_PER_STORE_SQL = """
    SELECT ss_store_sk, count(*) AS n, sum(ss_net_paid::DECIMAL(20, 2))::DOUBLE AS s
    FROM store_sales GROUP BY ALL
"""

PRICE_PER_CATEGORY_SQL = """
    SELECT category, count(*) AS n, sum(price::DECIMAL(20, 2))::DOUBLE AS s
    FROM store_orders GROUP BY ALL
"""

TRIAL_SUMMARY_SQL = """
    SELECT trial_id, codec, file_format,
           round(size_bytes * 0.000000001, 4)::DOUBLE AS size_gb, file_count,
           round(write_s::VARCHAR::DECIMAL(34, 18), 2)::DOUBLE AS write_s,
           round(agg_s[1]::VARCHAR::DECIMAL(34, 18), 3)::DOUBLE AS agg_first_s,
           round((agg_s[2]::VARCHAR::DECIMAL(34, 18) + agg_s[3]::VARCHAR::DECIMAL(34, 18)) * 0.5,
                 3)::DOUBLE AS agg_next_s,
           if(size_bytes IS NULL OR write_s IS NULL, 'FAILED', 'OK') AS status
    FROM bench_trials
"""

RESOLVED_NAMES_SQL = """
    WITH requested AS (
        SELECT file_format, codec, count(*) AS trials,
               lower(trim(file_format, ' ')) AS f, lower(trim(codec, ' ')) AS c
        FROM bench_trials GROUP BY file_format, codec)
    SELECT file_format, codec, trials, if(f IN ('parquet', 'orc'), f, NULL) AS writer_format,
           CASE WHEN writer_format IS NULL THEN NULL
                WHEN c IN ('none', 'uncompressed') THEN 'none'
                WHEN c IN ('snappy', 'lz4', 'zstd') THEN c
                WHEN c IN ('gzip', 'zlib') THEN if(f = 'orc', 'zlib', 'gzip') END AS writer_codec,
           CASE WHEN writer_format IS NULL THEN 'unknown_format'
                WHEN writer_codec IS NULL THEN 'unsupported_codec' ELSE 'ok' END AS status
    FROM requested
"""

_NORMALISED_TRIALS_SQL = """
    SELECT * REPLACE (
        lower(trim(file_format, ' ')) AS file_format,
        CASE lower(trim(codec, ' ')) WHEN 'uncompressed' THEN 'none' WHEN 'zlib' THEN 'gzip'
             ELSE lower(trim(codec, ' ')) END AS codec)
    FROM bench_trials WHERE trim(file_format, ' ') <> '' AND trim(codec, ' ') <> ''
"""

_MEASURED_TRIALS_SQL = f"""
    SELECT * FROM ({_NORMALISED_TRIALS_SQL}) WHERE row_count > 0 AND size_bytes > 0 AND write_s > 0
"""

CODEC_RANKING_SQL = f"""
    WITH latest AS (
        SELECT * FROM ({_NORMALISED_TRIALS_SQL}) WHERE size_bytes > 0 AND write_s IS NOT NULL
        QUALIFY trial_id = max(trial_id) OVER (PARTITION BY run_id, file_format, codec))
    SELECT run_id, file_format, t.codec, t.size_bytes, t.write_s,
           (200 * plain.size_bytes::HUGEINT + t.size_bytes) // (2 * t.size_bytes::HUGEINT) / 100
               AS ratio,
           rank() OVER (PARTITION BY run_id ORDER BY t.size_bytes)::INT AS size_rank,
           rank() OVER (PARTITION BY run_id ORDER BY t.write_s)::INT AS write_rank
    FROM latest t LEFT JOIN (FROM latest WHERE codec = 'none') plain USING (run_id, file_format)
"""

CODEC_SCORECARD_SQL = f"""
    SELECT file_format, codec, count(*) AS trials, median(size_bytes / row_count) AS bytes_per_row,
           median(row_count / write_s) AS rows_per_second,
           median(CASE WHEN agg_s[1] > 0 AND agg_s[2] > 0 AND agg_s[3] > 0
                       THEN agg_s[1] / ((agg_s[2] + agg_s[3]) / 2) END) AS warm_speedup
    FROM ({_MEASURED_TRIALS_SQL}) GROUP BY file_format, codec
"""

# Fit the two-predictor model in two stages: regress on log row count, then regress the residuals.
WRITE_TIME_MODEL_SQL = f"""
    WITH logs AS (
        SELECT file_format, codec, ln(row_count) AS x, ln(size_bytes) AS z, ln(write_s) AS y
        FROM ({_MEASURED_TRIALS_SQL})),
    lines AS (
        SELECT *, regr_slope(y, x) OVER w AS y_slope, regr_intercept(y, x) OVER w AS y_start,
               regr_slope(z, x) OVER w AS z_slope, regr_intercept(z, x) OVER w AS z_start
        FROM logs WINDOW w AS (PARTITION BY file_format, codec)),
    rests AS (
        SELECT *, y - y_start - y_slope * x AS y_rest, z - z_start - z_slope * x AS z_rest
        FROM lines),
    fits AS (
        SELECT file_format, codec, count(*) AS trials,
               if(min(x) < max(x) AND avg(z_rest * z_rest) > 1e-12 * var_pop(z) AND min(z) < max(z),
                  sum(y_rest * z_rest) / nullif(sum(z_rest * z_rest), 0), NULL) AS bytes_exponent,
               min(y_slope) - bytes_exponent * min(z_slope) AS rows_exponent,
               min(y_start) - bytes_exponent * min(z_start) AS intercept
        FROM rests GROUP BY file_format, codec HAVING count(*) >= 5)
    SELECT file_format, codec, trials, intercept, rows_exponent, bytes_exponent,
           sqrt(avg((y - intercept - rows_exponent * x - bytes_exponent * z) ^ 2)) AS rmse,
           exp(intercept + rows_exponent * ln(1e8) + bytes_exponent * ln(2e9)) AS predicted_s
    FROM fits JOIN logs USING (file_format, codec) GROUP BY ALL
"""
