"""Reference SQL for DuckDB over the landed tables, one statement per query.

Each statement restates what a job returns in plain SQL, formulated independently of
the Spark plan (row_number instead of max_by, recursive CTEs instead of chunked
scans, range joins instead of bucketed windows), so the tests can compare the two.
Tables are DuckDB views under their own names and the DuckDB session runs in UTC.
"""

# Building blocks shared by several statements.

FINAL_BARS = """
final_bars AS (
  SELECT pair, open_time, open_time + INTERVAL 1 HOUR AS available_at, open, high, low, close, volume, fetched_at,
         CAST(versions AS INTEGER) AS versions
  FROM (
    SELECT *, count(*) OVER (PARTITION BY pair, open_time) AS versions,
           row_number() OVER (PARTITION BY pair, open_time ORDER BY fetched_at DESC, close DESC, volume DESC) AS rn
    FROM klines
    WHERE volume IS NOT NULL AND volume >= 0 AND low > 0 AND low <= least(open, close)
      AND high >= greatest(open, close) AND fetched_at >= open_time + INTERVAL 1 HOUR
  ) WHERE rn = 1
)"""

CANDLES = """
unique_ticks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pair, trade_id ORDER BY recv_at) AS rn FROM ticks
  ) WHERE rn = 1
),
ordered_ticks AS (
  SELECT *, date_trunc('hour', ts) AS bar,
         first_value(price) OVER (PARTITION BY pair, date_trunc('hour', ts) ORDER BY ts, trade_id) AS o,
         first_value(price) OVER (PARTITION BY pair, date_trunc('hour', ts) ORDER BY ts DESC, trade_id DESC) AS c
  FROM unique_ticks
),
candles AS (
  SELECT pair, bar AS date, bar + INTERVAL 1 HOUR AS available_at, any_value(o) AS open, max(price) AS high,
         min(price) AS low, any_value(c) AS close, sum(qty) AS volume, count(*) AS trades
  FROM ordered_ticks GROUP BY pair, bar
)"""

PAYLOAD_ENTRIES = """
shaped AS (
  SELECT payload_id, source, fetched_at, http_status, body,
         CASE WHEN source = 'chainstats' AND json_valid(body) AND json_type(body) = 'ARRAY'
                THEN json_extract(body, '$[*]')
              WHEN source = 'ledgerlens' AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS items,
         CASE source WHEN 'chainstats' THEN '$.name' ELSE '$.chain' END AS nk,
         CASE source WHEN 'chainstats' THEN '$.tvl' ELSE '$.tvl_usd' END AS vk
  FROM payload_rows
),
entries AS (
  SELECT payload_id, source, fetched_at, http_status, e, pos, nk, vk FROM (
    SELECT *, unnest(items) AS e, generate_subscripts(items, 1) - 1 AS pos FROM shaped WHERE items IS NOT NULL
  )
),
typed AS (
  SELECT payload_id, source, fetched_at, http_status, pos,
         CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, nk) = 'VARCHAR' THEN json_extract_string(e, nk) END AS chain,
         CASE WHEN json_type(e, vk) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER', 'DOUBLE')
                THEN CAST(json_extract(e, vk) AS DOUBLE)
              WHEN json_type(e, vk) = 'VARCHAR'
                   AND regexp_matches(json_extract_string(e, vk), '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                THEN TRY_CAST(json_extract_string(e, vk) AS DOUBLE) END AS raw
  FROM entries
),
named AS (
  SELECT *, CASE WHEN isfinite(raw) THEN raw END AS tvl,
         row_number() OVER (PARTITION BY payload_id, chain ORDER BY pos) AS nth
  FROM typed WHERE chain IS NOT NULL
)"""

UNIQUE_PAYLOADS = "payload_rows AS (SELECT DISTINCT payload_id, source, fetched_at, http_status, body FROM payloads)"
ALL_PAYLOADS = "payload_rows AS (SELECT payload_id, source, fetched_at, http_status, body FROM payloads)"

PANEL = f"""
{UNIQUE_PAYLOADS},
{PAYLOAD_ENTRIES},
panel AS (
  SELECT payload_id, source, fetched_at, chain, CAST(pos AS INTEGER) AS pos, tvl AS tvl_usd
  FROM named WHERE nth = 1 AND tvl IS NOT NULL AND http_status IS NOT NULL AND http_status < 400
)"""

DAILY_SUMMARY = """
daily AS (
  SELECT source, chain, CAST(fetched_at AS DATE) AS day,
         arg_min(tvl_usd, CAST(epoch_us(fetched_at) AS HUGEINT) * 10000000000 + payload_id) AS first_tvl,
         arg_max(tvl_usd, CAST(epoch_us(fetched_at) AS HUGEINT) * 10000000000 + payload_id) AS last_tvl,
         min(tvl_usd) AS min_tvl, max(tvl_usd) AS max_tvl, count(*) AS polls
  FROM panel GROUP BY ALL
)"""


def _outcomes(payload_rows: str, source: str = "chainstats") -> str:
    return f"""
{payload_rows},
{PAYLOAD_ENTRIES},
requested AS (SELECT * FROM (VALUES ('Ethereum')) AS r(chain)),
firsts AS (SELECT payload_id, chain, tvl FROM named WHERE nth = 1),
polls AS (
  SELECT s.payload_id, r.chain, s.fetched_at, s.http_status, s.source, s.items IS NOT NULL AS shape_ok
  FROM shaped s, requested r
  WHERE s.source = '{source}'
),
outcomes AS (
  SELECT polls.*, f.tvl,
         CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
              WHEN NOT shape_ok THEN 'bad_json'
              WHEN f.payload_id IS NULL THEN 'chain_not_found'
              WHEN f.tvl IS NULL THEN 'bad_tvl' ELSE 'ok' END AS status
  FROM polls LEFT JOIN firsts f ON f.payload_id = polls.payload_id AND f.chain = polls.chain
)"""


TVL_POLL_OUTCOMES = f"""WITH {_outcomes(UNIQUE_PAYLOADS)}
SELECT payload_id, chain, fetched_at, http_status, status, CASE WHEN status = 'ok' THEN tvl END AS tvl_usd
FROM outcomes"""

# Rows landed twice give their snapshot twice, so the payload rows are not deduplicated.
TVL_INGEST = f"""WITH {_outcomes(UNIQUE_PAYLOADS)},
copies AS (SELECT payload_id, count(*) AS n FROM payloads GROUP BY payload_id)
SELECT o.chain, o.tvl AS tvl_usd, epoch_us(o.fetched_at) // 1000 AS timestamp, o.source,
       CAST(o.fetched_at AS DATE) AS day
FROM outcomes o JOIN copies c USING (payload_id), range(c.n) AS t(i)
WHERE o.status = 'ok'"""

MULTI_SOURCE_INGEST = f"""WITH {UNIQUE_PAYLOADS},
{PAYLOAD_ENTRIES},
copies AS (SELECT payload_id, count(*) AS n FROM payloads GROUP BY payload_id)
SELECT n.chain, n.tvl AS tvl_usd, epoch_us(n.fetched_at) // 1000 AS timestamp, n.source,
       CAST(n.fetched_at AS DATE) AS day
FROM named n JOIN copies c USING (payload_id), range(c.n) AS t(i)
WHERE n.nth = 1 AND n.chain = 'Ethereum' AND n.tvl IS NOT NULL AND n.http_status IS NOT NULL
  AND n.http_status < 400"""

CHAIN_TVL_PANEL = f"WITH {PANEL} SELECT * FROM panel"

TVL_LATEST = f"""WITH {PANEL}
SELECT source, chain, arg_max(fetched_at, CAST(epoch_us(fetched_at) AS HUGEINT) * 10000000000 + payload_id) AS fetched_at,
       arg_max(tvl_usd, CAST(epoch_us(fetched_at) AS HUGEINT) * 10000000000 + payload_id) AS tvl_usd, count(*) AS polls
FROM panel GROUP BY ALL"""

TVL_DAILY_SUMMARY = f"WITH {PANEL}, {DAILY_SUMMARY} SELECT * FROM daily"

TVL_DAY_CHANGE = f"""WITH {PANEL}, {DAILY_SUMMARY}
SELECT d.source, d.chain, d.day, d.last_tvl, p.last_tvl AS prev_tvl,
       CASE WHEN p.last_tvl <> 0 THEN d.last_tvl / p.last_tvl - 1 END AS change_ratio
FROM daily d JOIN daily p ON p.source = d.source AND p.chain = d.chain AND p.day = d.day - 1"""

TOP_CHAINS_DAILY = f"""WITH {PANEL}, {DAILY_SUMMARY}
SELECT source, day, CAST(rank AS INTEGER) AS rank, chain, last_tvl,
       CASE WHEN total <> 0 THEN last_tvl / total END AS share
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, day ORDER BY last_tvl DESC, chain COLLATE "C" ASC) AS rank,
         sum(last_tvl) OVER (PARTITION BY source, day) AS total
  FROM daily
) WHERE rank <= 10"""

SOURCE_TVL_DIFF = f"""WITH {PANEL},
hourly AS (
  SELECT source, chain, date_trunc('hour', fetched_at) AS hour,
         arg_max(tvl_usd, CAST(epoch_us(fetched_at) AS HUGEINT) * 10000000000 + payload_id) AS tvl
  FROM panel GROUP BY ALL
)
SELECT a.chain, a.hour, a.tvl AS chainstats_tvl, b.tvl AS ledgerlens_tvl,
       CASE WHEN a.tvl <> 0 THEN b.tvl / a.tvl - 1 END AS diff_ratio,
       coalesce(abs(CASE WHEN a.tvl <> 0 THEN b.tvl / a.tvl - 1 END) > 0.02, false) AS flagged
FROM hourly a JOIN hourly b ON a.chain = b.chain AND a.hour = b.hour
WHERE a.source = 'chainstats' AND b.source = 'ledgerlens'"""

POLL_HEALTH = f"""
{UNIQUE_PAYLOADS},
{PAYLOAD_ENTRIES},
health AS (
  SELECT source, fetched_at,
         CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
              WHEN items IS NULL THEN 'bad_json' ELSE 'ok' END AS status
  FROM shaped
)"""

# Hours are enumerated outright here, unlike the job's sentinel-and-lag formulation.
POLL_GAPS = f"""WITH {POLL_HEALTH},
bounds AS (SELECT source, date_trunc('hour', min(fetched_at)) AS lo, date_trunc('hour', max(fetched_at)) AS hi
           FROM health GROUP BY source),
hours AS (SELECT source, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
covered AS (SELECT DISTINCT source, date_trunc('hour', fetched_at) AS hour FROM health WHERE status = 'ok'),
open_hours AS (
  SELECT h.source, h.hour FROM hours h LEFT JOIN covered c USING (source, hour) WHERE c.hour IS NULL
),
runs AS (
  SELECT source, hour, epoch(hour) // 3600 - row_number() OVER (PARTITION BY source ORDER BY hour) AS grp
  FROM open_hours
)
SELECT source, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, CAST(count(*) AS INTEGER) AS hours
FROM runs GROUP BY source, grp"""

POLL_HEALTH_DAILY = f"""WITH {POLL_HEALTH}
SELECT CAST(grouping(source) + grouping(day) + grouping(status) AS INTEGER) AS level, source, day, status,
       count(*) AS polls
FROM (SELECT source, CAST(fetched_at AS DATE) AS day, status FROM health)
GROUP BY ROLLUP (source, day, status)"""

CANDLE_BUILD = f"WITH {CANDLES} SELECT * FROM candles"

WHITELIST_TICKS = """SELECT *, split_part(pair, '/', 1) AS base,
       CASE WHEN strpos(pair, '/') > 0 THEN substr(pair, strpos(pair, '/') + 1) END AS quote
FROM ticks WHERE pair IN ('BTC/USDT', 'ETH/USDT')"""

LATE_TICKS = """SELECT pair, date_trunc('hour', ts) AS date, count(*) AS late_rows, count(DISTINCT trade_id) AS late_trades,
       max((epoch_us(recv_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM ticks WHERE recv_at > date_trunc('hour', ts) + INTERVAL 70 MINUTE GROUP BY ALL"""

KLINE_MERGE = f"WITH {FINAL_BARS} SELECT * FROM final_bars"

KLINE_QUARANTINE = """SELECT * FROM (
  SELECT pair, open_time, open, high, low, close, volume, fetched_at,
         CASE WHEN volume IS NULL THEN 'null_volume' WHEN volume < 0 THEN 'negative_volume'
              WHEN low <= 0 THEN 'nonpositive_low' WHEN high < low THEN 'high_below_low'
              WHEN open > high OR open < low OR close > high OR close < low THEN 'body_outside_range' END AS reason
  FROM klines
) WHERE reason IS NOT NULL"""

# Missing hours are enumerated outright, unlike the job's lag over present bars.
KLINE_GAPS = f"""WITH {FINAL_BARS},
bounds AS (SELECT pair, min(open_time) AS lo, max(open_time) AS hi FROM final_bars GROUP BY pair),
hours AS (SELECT pair, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS open_time FROM bounds),
missing AS (SELECT h.pair, h.open_time FROM hours h LEFT JOIN final_bars b USING (pair, open_time)
            WHERE b.close IS NULL),
runs AS (SELECT pair, open_time, epoch(open_time) // 3600 - row_number() OVER (PARTITION BY pair ORDER BY open_time) AS g
         FROM missing)
SELECT pair, min(open_time) AS gap_start, CAST(count(*) AS INTEGER) AS missing_bars FROM runs GROUP BY pair, g"""

DAILY_CANDLES = f"""WITH {FINAL_BARS}
SELECT pair, date_trunc('day', open_time) AS day_start, date_trunc('day', open_time) + INTERVAL 24 HOUR AS available_at,
       arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close,
       sum(volume) AS volume, CAST(count(*) AS INTEGER) AS bars
FROM final_bars GROUP BY pair, date_trunc('day', open_time)"""

LOG_RETURNS = """
returns AS (
  SELECT b.pair, b.open_time, ln(b.close / p.close) AS r
  FROM final_bars b JOIN final_bars p ON p.pair = b.pair AND p.open_time = b.open_time - INTERVAL 1 HOUR
)"""

REALIZED_VOLATILITY = f"""WITH {FINAL_BARS}, {LOG_RETURNS}
SELECT pair, CAST(open_time AS DATE) AS day, CAST(count(*) AS INTEGER) AS returns, sqrt(sum(r * r)) AS realized_vol,
       avg(r) AS mean_return
FROM returns GROUP BY ALL HAVING count(*) >= 2"""

KLINE_TICK_RECONCILE = f"""WITH {FINAL_BARS}, {CANDLES}
SELECT coalesce(k.pair, c.pair) AS pair, coalesce(k.open_time, c.date) AS open_time,
       k.pair IS NOT NULL AS in_klines, c.pair IS NOT NULL AS in_ticks,
       CASE WHEN k.close <> 0 THEN c.close / k.close - 1 END AS close_diff,
       CASE WHEN k.volume <> 0 THEN c.volume / k.volume END AS volume_ratio,
       (k.pair IS NULL OR c.pair IS NULL OR coalesce(abs(c.close / k.close - 1) > 0.01, false)) AS flagged
FROM final_bars k FULL OUTER JOIN candles c ON k.pair = c.pair AND k.open_time = c.date"""

PAIR_UNIVERSE = f"""WITH {FINAL_BARS},
pairs AS (SELECT pair FROM ticks UNION SELECT pair FROM klines UNION SELECT pair FROM pair_chain),
t AS (SELECT pair, count(DISTINCT trade_id) AS trades, min(ts) AS first_trade_at, max(ts) AS last_trade_at
      FROM ticks GROUP BY pair),
b AS (SELECT pair, count(*) AS bars FROM final_bars GROUP BY pair)
SELECT p.pair, split_part(p.pair, '/', 1) AS base,
       CASE WHEN strpos(p.pair, '/') > 0 THEN substr(p.pair, strpos(p.pair, '/') + 1) END AS quote,
       pc.chain, pc.listed_at, coalesce(t.trades, 0) AS trades, t.first_trade_at, t.last_trade_at,
       coalesce(b.bars, 0) AS bars, p.pair IN ('BTC/USDT', 'ETH/USDT') AS whitelisted
FROM pairs p LEFT JOIN pair_chain pc USING (pair) LEFT JOIN t USING (pair) LEFT JOIN b USING (pair)
WHERE p.pair IS NOT NULL"""

QUOTE_SPREAD_HOURLY = """SELECT pair, date_trunc('hour', ts) AS date, count(*) AS quotes,
       count(*) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL) AS two_sided,
       count(*) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > ask) AS crossed,
       avg((ask - bid) / ((ask + bid) / 2) * 10000) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid <= ask)
         AS mean_spread_bps,
       max((ask - bid) / ((ask + bid) / 2) * 10000) FILTER (WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid <= ask)
         AS max_spread_bps
FROM quotes GROUP BY ALL"""

TVL_NORM = f"""WITH {PANEL},
bars AS (
  SELECT chain, date, tvl FROM (
    SELECT chain, date_trunc('hour', fetched_at) AS date, tvl_usd AS tvl,
           row_number() OVER (PARTITION BY chain, date_trunc('hour', fetched_at)
                              ORDER BY fetched_at DESC, tvl_usd DESC) AS rn
    FROM panel WHERE source = 'chainstats'
  ) WHERE rn = 1
)
SELECT a.chain, a.date, a.date + INTERVAL 1 HOUR AS available_at, a.tvl,
       CASE WHEN max(b.tvl) <> min(b.tvl) THEN (a.tvl - min(b.tvl)) / (max(b.tvl) - min(b.tvl)) END AS tvl_norm
FROM bars a JOIN bars b ON a.chain = b.chain AND b.date BETWEEN a.date - INTERVAL 23 HOUR AND a.date
GROUP BY a.chain, a.date, a.tvl"""

FUNDING_BARS = """
funding_bars AS (
  SELECT pair, date, funding_rate FROM (
    SELECT pair, date_trunc('hour', ts) AS date, funding_rate,
           row_number() OVER (PARTITION BY pair, date_trunc('hour', ts) ORDER BY ts DESC, funding_rate DESC) AS rn
    FROM funding WHERE funding_rate IS NOT NULL
  ) WHERE rn = 1
),
funding_z AS (
  SELECT a.pair, a.date, a.date + INTERVAL 1 HOUR AS available_at, a.funding_rate,
         CAST(count(*) AS INTEGER) AS n_obs,
         CASE WHEN count(*) >= 12 AND stddev_samp(b.funding_rate) <> 0
              THEN (a.funding_rate - avg(b.funding_rate)) / stddev_samp(b.funding_rate) END AS funding_rate_z
  FROM funding_bars a JOIN funding_bars b ON a.pair = b.pair AND b.date BETWEEN a.date - INTERVAL 167 HOUR AND a.date
  GROUP BY a.pair, a.date, a.funding_rate
)"""

FUNDING_RATE_Z = f"WITH {FUNDING_BARS} SELECT * FROM funding_z"

OI_BARS = """
oi_bars AS (
  SELECT pair, date, open_interest FROM (
    SELECT pair, date_trunc('hour', ts) AS date, open_interest,
           row_number() OVER (PARTITION BY pair, date_trunc('hour', ts) ORDER BY ts DESC, open_interest DESC) AS rn
    FROM open_interest WHERE open_interest IS NOT NULL
  ) WHERE rn = 1
),
oi AS (
  SELECT a.pair, a.date, a.date + INTERVAL 1 HOUR AS available_at, a.open_interest,
         CASE WHEN p.open_interest <> 0 THEN a.open_interest / p.open_interest - 1 END AS oi_change
  FROM oi_bars a LEFT JOIN oi_bars p ON p.pair = a.pair AND p.date = a.date - INTERVAL 1 HOUR
)"""

OI_CHANGE = f"WITH {OI_BARS} SELECT * FROM oi"

SENTIMENT = """
sentiment AS (
  SELECT pair, date_trunc('hour', ts) AS date, date_trunc('hour', ts) + INTERVAL 1 HOUR AS available_at,
         count(*) AS messages, sum(weight) AS weight_sum,
         CASE WHEN sum(weight) <> 0 THEN sum(score * weight) / sum(weight) END AS sentiment_score
  FROM messages
  WHERE pair IS NOT NULL AND score IS NOT NULL AND seen_at <= date_trunc('hour', ts) + INTERVAL 1 HOUR
  GROUP BY pair, date_trunc('hour', ts)
)"""

SENTIMENT_SCORE = f"WITH {SENTIMENT} SELECT * FROM sentiment"

ASOF_FUNDING = f"""WITH {FINAL_BARS},
f AS (SELECT pair, ts, max(funding_rate) AS funding_rate FROM funding GROUP BY pair, ts),
m AS (
  SELECT b.pair, b.open_time, b.available_at, b.close, f.ts AS funding_ts, f.funding_rate
  FROM final_bars b ASOF LEFT JOIN f ON f.pair = b.pair AND f.ts <= b.available_at
)
SELECT pair, open_time, available_at, close,
       CASE WHEN funding_ts >= available_at - INTERVAL 24 HOUR THEN funding_ts END AS funding_ts,
       CASE WHEN funding_ts >= available_at - INTERVAL 24 HOUR THEN funding_rate END AS funding_rate
FROM m"""

TVL_NORM_CTE = """
tvl_bars AS (
  SELECT chain, date, tvl FROM (
    SELECT chain, date_trunc('hour', fetched_at) AS date, tvl_usd AS tvl,
           row_number() OVER (PARTITION BY chain, date_trunc('hour', fetched_at)
                              ORDER BY fetched_at DESC, tvl_usd DESC) AS rn
    FROM panel WHERE source = 'chainstats'
  ) WHERE rn = 1
),
tvl_norm AS (
  SELECT a.chain, a.date + INTERVAL 1 HOUR AS available_at,
         CASE WHEN max(b.tvl) <> min(b.tvl) THEN (a.tvl - min(b.tvl)) / (max(b.tvl) - min(b.tvl)) END AS tvl_norm
  FROM tvl_bars a JOIN tvl_bars b ON a.chain = b.chain AND b.date BETWEEN a.date - INTERVAL 23 HOUR AND a.date
  GROUP BY a.chain, a.date, a.tvl
)"""

FEATURES = f"""{FINAL_BARS}, {PANEL}, {TVL_NORM_CTE}, {FUNDING_BARS}, {OI_BARS}, {SENTIMENT},
fm AS (
  SELECT b.pair, b.open_time, b.available_at, b.open, b.high, b.low, b.close, b.volume,
         CASE WHEN s.available_at >= b.available_at - INTERVAL 24 HOUR THEN s.sentiment_score END AS sentiment_score,
         CASE WHEN t.available_at >= b.available_at - INTERVAL 24 HOUR THEN t.tvl_norm END AS tvl_norm,
         CASE WHEN z.available_at >= b.available_at - INTERVAL 24 HOUR THEN z.funding_rate_z END AS funding_rate_z,
         CASE WHEN o.available_at >= b.available_at - INTERVAL 24 HOUR THEN o.oi_change END AS oi_change
  FROM final_bars b
  LEFT JOIN pair_chain pc ON pc.pair = b.pair
  ASOF LEFT JOIN sentiment s ON s.pair = b.pair AND s.available_at <= b.available_at
  ASOF LEFT JOIN tvl_norm t ON t.chain = pc.chain AND t.available_at <= b.available_at
  ASOF LEFT JOIN funding_z z ON z.pair = b.pair AND z.available_at <= b.available_at
  ASOF LEFT JOIN oi o ON o.pair = b.pair AND o.available_at <= b.available_at
)"""

FEATURE_MATRIX = f"WITH {FEATURES} SELECT * FROM fm"

FEATURE_COVERAGE = f"""WITH {FEATURES},
counts AS (
  SELECT pair, count(*) AS bars, count(sentiment_score) AS s, count(tvl_norm) AS t, count(funding_rate_z) AS z,
         count(oi_change) AS o,
         count(*) FILTER (WHERE sentiment_score IS NOT NULL AND tvl_norm IS NOT NULL AND funding_rate_z IS NOT NULL
                          AND oi_change IS NOT NULL) AS a
  FROM fm GROUP BY pair
)
SELECT pair, bars, feature, filled, filled / bars AS share FROM (
  SELECT pair, bars, 'sentiment_score' AS feature, s AS filled FROM counts
  UNION ALL SELECT pair, bars, 'tvl_norm', t FROM counts
  UNION ALL SELECT pair, bars, 'funding_rate_z', z FROM counts
  UNION ALL SELECT pair, bars, 'oi_change', o FROM counts
  UNION ALL SELECT pair, bars, 'all', a FROM counts
)"""

FUNDING_DAILY = """SELECT pair, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS settlements, sum(rate) AS funding_sum,
       max(abs(rate)) AS max_abs_rate
FROM (SELECT pair, ts, max(funding_rate) AS rate FROM funding WHERE funding_rate IS NOT NULL GROUP BY pair, ts)
GROUP BY ALL"""

DEFAULT_STRATEGY_SIGNALS = f"""WITH {FINAL_BARS}
SELECT pair, open_time, available_at, open, high, low, close, volume, false AS enter_long, false AS exit_long
FROM final_bars"""

# The EMA as a recursive walk over each pair's bars in order.
EMA_CTE = """
ordered AS (
  SELECT pair, open_time, available_at, open, high, low, close,
         row_number() OVER (PARTITION BY pair ORDER BY open_time) AS i
  FROM final_bars
),
walk AS (
  SELECT pair, open_time, i, close, close AS ema_fast, close AS ema_slow FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.pair, o.open_time, o.i, o.close,
         w.ema_fast + (2.0 / 13) * (o.close - w.ema_fast),
         w.ema_slow + (2.0 / 27) * (o.close - w.ema_slow)
  FROM walk w JOIN ordered o ON o.pair = w.pair AND o.i = w.i + 1
),
signals AS (
  SELECT o.pair, o.open_time, o.available_at, o.open, o.high, o.low, o.close, w.ema_fast, w.ema_slow,
         coalesce(w.ema_fast > w.ema_slow AND
                  lag(w.ema_fast) OVER (PARTITION BY o.pair ORDER BY o.open_time)
                  <= lag(w.ema_slow) OVER (PARTITION BY o.pair ORDER BY o.open_time), false) AS enter_long,
         coalesce(w.ema_fast < w.ema_slow AND
                  lag(w.ema_fast) OVER (PARTITION BY o.pair ORDER BY o.open_time)
                  >= lag(w.ema_slow) OVER (PARTITION BY o.pair ORDER BY o.open_time), false) AS exit_long
  FROM ordered o JOIN walk w USING (pair, open_time)
)"""

EMA = f"""WITH RECURSIVE {FINAL_BARS},
ordered AS (SELECT pair, open_time, close, row_number() OVER (PARTITION BY pair ORDER BY open_time) AS i FROM final_bars),
walk AS (
  SELECT pair, open_time, i, close, close AS ema FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.pair, o.open_time, o.i, o.close, w.ema + (2.0 / 13) * (o.close - w.ema)
  FROM walk w JOIN ordered o ON o.pair = w.pair AND o.i = w.i + 1
)
SELECT pair, open_time, close, ema FROM walk"""

CROSSOVER_SIGNALS = f"WITH RECURSIVE {FINAL_BARS}, {EMA_CTE} SELECT * FROM signals"

# Outcomes by a plain range join of each signal with the bars of its horizon.
OUTCOMES_CTE = """
nexts AS (
  SELECT *, lead(open_time) OVER (PARTITION BY pair ORDER BY open_time) AS entry_date,
         lead(open) OVER (PARTITION BY pair ORDER BY open_time) AS entry_price,
         max(open_time) OVER (PARTITION BY pair) AS pair_last
  FROM signals
),
sig AS (
  SELECT pair, open_time AS signal_date, entry_date, entry_price, pair_last,
         round(entry_price * 0.98, 8) AS stop, round(entry_price * 1.10, 8) AS target
  FROM nexts WHERE enter_long AND entry_date IS NOT NULL
),
scan AS (
  SELECT s.*, b.open_time, b.close,
         CASE WHEN b.open <= s.stop THEN 'stop_loss' WHEN b.open >= s.target THEN 'roi'
              WHEN b.low <= s.stop THEN 'stop_loss' WHEN b.high >= s.target THEN 'roi'
              WHEN b.exit_long THEN 'exit_signal' END AS reason,
         CASE WHEN b.open <= s.stop THEN b.open WHEN b.open >= s.target THEN b.open
              WHEN b.low <= s.stop THEN s.stop WHEN b.high >= s.target THEN s.target
              WHEN b.exit_long THEN b.close END AS price
  FROM sig s JOIN signals b ON b.pair = s.pair AND b.open_time >= s.entry_date
                          AND b.open_time < s.entry_date + INTERVAL 24 HOUR
),
firsts AS (
  SELECT pair, signal_date, arg_min(open_time, open_time) FILTER (WHERE reason IS NOT NULL) AS hit_time,
         arg_min(reason, open_time) FILTER (WHERE reason IS NOT NULL) AS hit_reason,
         arg_min(price, open_time) FILTER (WHERE reason IS NOT NULL) AS hit_price,
         max(open_time) AS last_time, arg_max(close, open_time) AS last_close
  FROM scan GROUP BY pair, signal_date
),
outcomes AS (
  SELECT s.pair, s.signal_date, s.entry_date, s.entry_price,
         CASE WHEN f.hit_time IS NOT NULL THEN f.hit_time
              WHEN s.pair_last < s.entry_date + INTERVAL 23 HOUR THEN NULL ELSE f.last_time END AS exit_date,
         CASE WHEN f.hit_time IS NOT NULL THEN f.hit_price
              WHEN s.pair_last < s.entry_date + INTERVAL 23 HOUR THEN NULL ELSE f.last_close END AS exit_price,
         CASE WHEN f.hit_time IS NOT NULL THEN f.hit_reason
              WHEN s.pair_last < s.entry_date + INTERVAL 23 HOUR THEN 'censored' ELSE 'horizon' END AS exit_reason
  FROM sig s JOIN firsts f USING (pair, signal_date)
)"""

SIGNAL_OUTCOMES = f"""WITH RECURSIVE {FINAL_BARS}, {EMA_CTE}, {OUTCOMES_CTE}
SELECT *, exit_price / entry_price - 1 AS return_ratio FROM outcomes"""

SUMMARY = """
done AS (SELECT *, exit_price / entry_price - 1 AS r FROM outcomes WHERE exit_reason <> 'censored'),
grouped AS (
  SELECT CAST(grouping(pair) + grouping(exit_reason) AS INTEGER) AS level, pair, exit_reason, count(*) AS trades,
         count(*) FILTER (WHERE r > 0) AS wins, avg(r) AS mean_return,
         sum(r) FILTER (WHERE r > 0) AS gain, sum(r) FILTER (WHERE r < 0) AS loss
  FROM done GROUP BY GROUPING SETS ((pair, exit_reason), (pair))
  UNION ALL
  SELECT 2, NULL, NULL, count(*), count(*) FILTER (WHERE r > 0), avg(r), sum(r) FILTER (WHERE r > 0),
         sum(r) FILTER (WHERE r < 0)
  FROM done
)
SELECT level, pair, exit_reason, trades, wins, CASE WHEN trades > 0 THEN wins / trades END AS win_rate, mean_return,
       CASE WHEN loss < 0 THEN coalesce(gain, 0) / abs(loss) END AS profit_factor
FROM grouped"""

OUTCOME_SUMMARY = f"WITH RECURSIVE {FINAL_BARS}, {EMA_CTE}, {OUTCOMES_CTE}, {SUMMARY}"

DEFAULT_BACKTEST = """SELECT 2 AS level, CAST(NULL AS VARCHAR) AS pair, CAST(NULL AS VARCHAR) AS exit_reason,
       CAST(0 AS BIGINT) AS trades, CAST(0 AS BIGINT) AS wins, CAST(NULL AS DOUBLE) AS win_rate,
       CAST(NULL AS DOUBLE) AS mean_return, CAST(NULL AS DOUBLE) AS profit_factor
FROM (SELECT count(*) FROM klines)"""

ORDERS_CTE = """
o AS (SELECT DISTINCT * FROM bot_orders),
f AS (SELECT DISTINCT * FROM order_fills),
per_order AS (
  SELECT o.order_id, o.pair, o.side, o.placed_at, o.qty, o.placed_at + INTERVAL 10 MINUTE AS timeout_at,
         count(f.fill_id) AS fills, coalesce(sum(f.fill_qty), 0) AS filled_qty,
         sum(f.fill_qty * f.fill_price) AS notional, sum(f.fee) AS fees, min(f.filled_at) AS first_fill_at,
         coalesce(bool_or(f.filled_at BETWEEN o.placed_at AND o.placed_at + INTERVAL 10 MINUTE), false) AS in_time
  FROM o LEFT JOIN f ON f.order_id = o.order_id
  GROUP BY o.order_id, o.pair, o.side, o.placed_at, o.qty
)"""

UNFILLED_ORDERS = f"""WITH {ORDERS_CTE}
SELECT order_id, pair, side, placed_at, timeout_at, first_fill_at FROM per_order WHERE NOT in_time"""

ORDER_FILL_SUMMARY = f"""WITH {ORDERS_CTE}
SELECT order_id, pair, side, qty, fills, filled_qty, CASE WHEN qty <> 0 THEN filled_qty / qty END AS fill_ratio,
       CASE WHEN fills > 0 AND filled_qty <> 0 THEN notional / filled_qty END AS avg_fill_price, fees, first_fill_at,
       CASE WHEN fills > 0 THEN (epoch_us(first_fill_at) - epoch_us(placed_at)) / 1e6 END AS seconds_to_first_fill
FROM per_order"""

VALUED_CTE = """
sides AS (
  SELECT pair, 'buy' AS side, ts, max(bid) AS price FROM quotes WHERE bid IS NOT NULL GROUP BY pair, ts
  UNION ALL
  SELECT pair, 'sell', ts, max(ask) FROM quotes WHERE ask IS NOT NULL GROUP BY pair, ts
),
rates AS (SELECT currency, ts, max(usd_rate) AS usd_rate FROM fx_rates GROUP BY currency, ts),
priced AS (
  SELECT o.order_id, o.pair, o.side, o.placed_at, o.qty, s.price, s.ts AS quote_ts,
         CASE WHEN strpos(o.pair, '/') > 0 THEN substr(o.pair, strpos(o.pair, '/') + 1) END AS currency
  FROM (SELECT DISTINCT order_id, pair, side, placed_at, qty FROM bot_orders) o
  ASOF LEFT JOIN sides s ON s.pair = o.pair AND s.side = o.side AND s.ts <= o.placed_at
),
valued AS (
  SELECT p.order_id, p.pair, p.side, p.placed_at, p.qty, p.price, p.quote_ts, r.usd_rate,
         p.qty * p.price * r.usd_rate AS usd_value
  FROM priced p ASOF LEFT JOIN rates r ON r.currency = p.currency AND r.ts <= p.placed_at
)"""

VALUE_ORDERS = f"WITH {VALUED_CTE} SELECT * FROM valued"

FILL_SLIPPAGE = """WITH o AS (SELECT DISTINCT * FROM bot_orders),
f AS (SELECT DISTINCT * FROM order_fills),
mids AS (SELECT pair, ts, max((bid + ask) / 2) AS mid FROM quotes
         WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid <= ask GROUP BY pair, ts),
j AS (SELECT f.fill_id, f.order_id, o.pair, o.side, f.fill_price, o.placed_at FROM f JOIN o USING (order_id))
SELECT j.fill_id, j.order_id, j.pair, j.side, j.fill_price, m.mid,
       CASE WHEN j.side = 'buy' THEN 1 ELSE -1 END * (j.fill_price - m.mid) / m.mid * 10000 AS slippage_bps
FROM j ASOF LEFT JOIN mids m ON m.pair = j.pair AND m.ts <= j.placed_at"""

ORDER_AUDIT = f"""WITH {ORDERS_CTE}, {VALUED_CTE}
SELECT p.pair, CAST(p.placed_at AS DATE) AS day, count(*) AS orders, count(*) FILTER (WHERE NOT p.in_time) AS unfilled,
       coalesce(sum(v.usd_value), 0) AS usd_value, count(*) FILTER (WHERE v.usd_value IS NULL) AS unvalued,
       CASE WHEN sum(p.qty) <> 0 THEN sum(p.filled_qty) / sum(p.qty) END AS filled_qty_ratio, sum(p.fees) AS fees
FROM per_order p LEFT JOIN valued v USING (order_id) GROUP BY ALL"""

WALK_FORWARD_SPLITS = f"""WITH {FEATURES},
labelled AS (
  SELECT a.pair, a.open_time, a.available_at, b.close / a.close - 1 AS label
  FROM fm a LEFT JOIN fm b ON b.pair = a.pair AND b.open_time = a.open_time + INTERVAL 1 HOUR
),
t0 AS (SELECT date_trunc('day', min(open_time)) AS t0 FROM fm),
folds AS (
  SELECT DISTINCT CAST(floor((epoch(l.open_time) - epoch(t0.t0) - 864000) / 864000) AS INTEGER) AS fold
  FROM labelled l, t0 WHERE l.open_time >= t0.t0 + INTERVAL 10 DAY
),
windows AS (SELECT fold, t0.t0 + INTERVAL 1 DAY * (10 + fold * 10) AS test_start FROM folds, t0)
SELECT w.fold, 'test' AS role, l.pair, l.open_time, l.label
FROM labelled l JOIN windows w ON l.open_time >= w.test_start AND l.open_time < w.test_start + INTERVAL 10 DAY
UNION ALL
SELECT w.fold, 'train', l.pair, l.open_time, l.label
FROM labelled l JOIN windows w ON l.open_time >= w.test_start - INTERVAL 10 DAY AND l.open_time < w.test_start
WHERE l.label IS NOT NULL AND l.available_at + INTERVAL 1 HOUR <= w.test_start"""

STREAM_CANDLES = f"""WITH {CANDLES}
SELECT * FROM candles WHERE date + INTERVAL 1 HOUR <= (SELECT max(ts) FROM ticks) - INTERVAL 10 MINUTE"""

LIVE_DEFAULT_SIGNALS = f"""WITH {CANDLES}
SELECT *, false AS enter_long, false AS exit_long FROM candles
WHERE date + INTERVAL 1 HOUR <= (SELECT max(ts) FROM ticks) - INTERVAL 10 MINUTE"""

STREAM_SENTIMENT = """SELECT pair, date_trunc('hour', ts) AS date, date_trunc('hour', ts) + INTERVAL 1 HOUR AS available_at,
       count(*) AS messages, sum(weight) AS weight_sum,
       CASE WHEN sum(weight) <> 0 THEN sum(score * weight) / sum(weight) END AS sentiment_score
FROM messages WHERE pair IS NOT NULL AND score IS NOT NULL
GROUP BY pair, date_trunc('hour', ts)
HAVING date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT max(ts) FROM messages) - INTERVAL 1 HOUR"""

STREAM_UNFILLED_ORDERS = f"""WITH {ORDERS_CTE},
wm AS (SELECT least((SELECT max(placed_at) FROM bot_orders), (SELECT max(filled_at) FROM order_fills))
              - INTERVAL 5 MINUTE AS wm)
SELECT order_id, pair, side, placed_at, timeout_at FROM per_order, wm WHERE NOT in_time AND timeout_at < wm.wm"""

STREAM_SIGNALS = f"""WITH RECURSIVE {FINAL_BARS}, {EMA_CTE}
SELECT pair, open_time, close, ema_fast, ema_slow, enter_long, exit_long FROM signals"""

BOT_PROFIT_DAILY = f"""WITH {FINAL_BARS},
f AS (
  SELECT o.pair, o.side, x.filled_at, x.fill_qty, x.fill_price, coalesce(x.fee, 0) AS fee
  FROM (SELECT DISTINCT * FROM order_fills) x JOIN (SELECT DISTINCT order_id, pair, side FROM bot_orders) o USING (order_id)
),
days AS (
  SELECT pair, CAST(unnest(generate_series(min(date_trunc('day', filled_at)),
                                           (SELECT max(date_trunc('day', filled_at)) FROM f), INTERVAL 1 DAY)) AS TIMESTAMPTZ) AS day
  FROM f GROUP BY pair
),
held AS (
  SELECT d.pair, d.day, d.day + INTERVAL 1 DAY AS day_end, split_part(d.pair, '/', 2) AS currency,
         count(*) FILTER (WHERE f.filled_at >= d.day) AS fills,
         sum(CASE f.side WHEN 'buy' THEN fill_qty ELSE -fill_qty END) AS position,
         sum(CASE f.side WHEN 'buy' THEN -fill_qty ELSE fill_qty END * fill_price - fee) AS cash
  FROM days d JOIN f ON f.pair = d.pair AND f.filled_at < d.day + INTERVAL 1 DAY GROUP BY ALL
),
rates AS (SELECT currency, ts, max(usd_rate) AS usd_rate FROM fx_rates GROUP BY ALL)
SELECT h.pair, CAST(h.day AS DATE) AS day, h.fills, h.position, h.cash, b.close AS mark,
       h.cash + h.position * b.close AS profit, (h.cash + h.position * b.close) * r.usd_rate AS profit_usd
FROM held h ASOF LEFT JOIN final_bars b ON b.pair = h.pair AND h.day_end >= b.available_at
ASOF LEFT JOIN rates r ON r.currency = h.currency AND h.day_end >= r.ts"""

DASHBOARD_OVERVIEW = f"""WITH {FINAL_BARS}, {PANEL},
now AS (SELECT max(available_at) AS t FROM final_bars),
newest AS (SELECT * FROM final_bars QUALIFY row_number() OVER (PARTITION BY pair ORDER BY open_time DESC) = 1),
volumes AS (SELECT pair, sum(volume) AS v FROM final_bars, now WHERE open_time >= t - INTERVAL 24 HOUR GROUP BY pair),
tvl AS (SELECT chain, tvl_usd FROM panel, now WHERE source = 'chainstats' AND fetched_at <= t
        QUALIFY row_number() OVER (PARTITION BY chain ORDER BY fetched_at DESC, payload_id DESC) = 1),
rate AS (SELECT pair, funding_rate FROM funding, now WHERE ts <= t AND funding_rate IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ts DESC, funding_rate DESC) = 1),
interest AS (SELECT pair, o.open_interest FROM open_interest o, now WHERE ts <= t AND o.open_interest IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ts DESC, o.open_interest DESC) = 1),
posts AS (SELECT pair, count(*) AS n, sum(score * weight) / nullif(sum(weight) FILTER (WHERE score IS NOT NULL), 0) AS s
          FROM messages, now WHERE ts > t - INTERVAL 24 HOUR AND ts <= t AND seen_at <= t GROUP BY pair)
SELECT n.pair, t AS as_of, n.close, n.close / b.close - 1 AS change_24h, coalesce(v, 0) AS volume_24h, tvl_usd,
       funding_rate, i.open_interest, coalesce(p.n, 0) AS posts_24h, s AS sentiment_24h
FROM newest n CROSS JOIN now LEFT JOIN final_bars b ON b.pair = n.pair AND b.open_time = n.open_time - INTERVAL 24 HOUR
LEFT JOIN volumes ON volumes.pair = n.pair LEFT JOIN pair_chain c ON c.pair = n.pair LEFT JOIN tvl ON tvl.chain = c.chain
LEFT JOIN rate r ON r.pair = n.pair LEFT JOIN interest i ON i.pair = n.pair LEFT JOIN posts p ON p.pair = n.pair"""

# Every query with a statement; jobs that reread their own written table share the
# statement of the table they rebuild.
ROLLING_VWAP = f"""
WITH {CANDLES},
ends AS (
  SELECT unnest(generate_series(min(date_trunc('hour', ts)), max(date_trunc('hour', ts)), INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS as_of
  FROM ticks
)
SELECT pair, as_of, count(*) AS trades, sum(qty) AS volume,
       CASE WHEN sum(qty) <> 0 THEN sum(price * qty) / sum(qty) END AS vwap
FROM ends JOIN unique_ticks ON ts >= as_of - INTERVAL 24 HOURS AND ts < as_of
GROUP BY pair, as_of
"""

ORDERS_IN_OUTAGES = """
WITH once AS (SELECT DISTINCT order_id, pair, placed_at FROM bot_orders),
fills AS (SELECT DISTINCT fill_id, order_id, filled_at FROM order_fills),
spans AS (
  SELECT o.order_id, pair, placed_at, coalesce(max(filled_at), placed_at + INTERVAL 10 MINUTES) AS closed_at
  FROM once o LEFT JOIN fills f ON f.order_id = o.order_id AND filled_at >= placed_at
  GROUP BY o.order_id, pair, placed_at
),
outages AS (
  SELECT pair, ts AS outage_start, lead(ts) OVER (PARTITION BY pair ORDER BY ts) AS outage_end FROM quotes
)
SELECT order_id, s.pair, placed_at, closed_at, outage_start, outage_end,
       (epoch_us(least(closed_at, outage_end)) - epoch_us(greatest(placed_at, outage_start))) / 1e6 AS blind_seconds
FROM spans s JOIN outages u ON s.pair = u.pair AND placed_at < outage_end AND outage_start < closed_at
WHERE outage_end > outage_start + INTERVAL 2 HOURS AND placed_at < closed_at
"""

FEED_SILENCE_ALARMS = """
WITH signs AS (
  SELECT 'ticks' AS feed, pair AS name, ts AS silent_since FROM ticks
  UNION SELECT 'quotes', pair, ts FROM quotes
  UNION SELECT 'open_interest', pair, ts FROM open_interest
  UNION SELECT 'payloads', source, fetched_at FROM payloads
),
followed AS (
  SELECT *, lead(silent_since) OVER (PARTITION BY feed, name ORDER BY silent_since) AS after, max(silent_since) OVER () AS latest FROM signs
)
SELECT feed, name, silent_since, silent_since + INTERVAL 2 HOURS AS alarm_at
FROM followed
WHERE (after IS NULL OR after > silent_since + INTERVAL 2 HOURS) AND silent_since + INTERVAL 2 HOURS <= latest - INTERVAL 10 MINUTES
"""

ACTIVITY_BURSTS = f"""
WITH {CANDLES},
happened AS (
  SELECT pair, ts, 1 AS trade, price * qty AS notional FROM unique_ticks
  UNION ALL SELECT pair, ts, 0, 0 FROM (SELECT DISTINCT msg_id, pair, ts FROM messages WHERE pair IS NOT NULL)
),
paused AS (
  SELECT *, CASE WHEN pair IN ('BTC/USDT', 'ETH/USDT') THEN INTERVAL 1 MINUTE ELSE INTERVAL 10 MINUTES END AS gap,
         lag(ts) OVER (PARTITION BY pair ORDER BY ts) AS before
  FROM happened
),
numbered AS (
  SELECT *, count_if(before IS NULL OR ts > before + gap) OVER (PARTITION BY pair ORDER BY ts) AS burst FROM paused
)
SELECT pair, min(ts) AS started_at, max(ts) AS ended_at, CAST(sum(trade) AS BIGINT) AS trades,
       CAST(sum(1 - trade) AS BIGINT) AS posts, sum(notional) AS notional
FROM numbered GROUP BY pair, burst, gap
HAVING max(ts) + gap <= least((SELECT max(ts) FROM ticks), (SELECT max(ts) FROM messages)) - INTERVAL 10 MINUTES
"""

BY_QUERY = {
    "tvl_poll_outcomes": TVL_POLL_OUTCOMES,
    "tvl_ingest": TVL_INGEST,
    "tvl_ingest_stream": TVL_INGEST,
    "multi_source_ingest": MULTI_SOURCE_INGEST,
    "chain_tvl_panel": CHAIN_TVL_PANEL,
    "tvl_latest": TVL_LATEST,
    "stream_tvl_latest": TVL_LATEST,
    "tvl_daily_summary": TVL_DAILY_SUMMARY,
    "tvl_day_change": TVL_DAY_CHANGE,
    "top_chains_daily": TOP_CHAINS_DAILY,
    "source_tvl_diff": SOURCE_TVL_DIFF,
    "poll_gaps": POLL_GAPS,
    "poll_health_daily": POLL_HEALTH_DAILY,
    "candle_build": CANDLE_BUILD,
    "candle_backfill": CANDLE_BUILD,
    "whitelist_ticks": WHITELIST_TICKS,
    "late_ticks": LATE_TICKS,
    "kline_merge": KLINE_MERGE,
    "kline_stream_merge": KLINE_MERGE,
    "kline_quarantine": KLINE_QUARANTINE,
    "kline_gaps": KLINE_GAPS,
    "daily_candles": DAILY_CANDLES,
    "realized_volatility": REALIZED_VOLATILITY,
    "kline_tick_reconcile": KLINE_TICK_RECONCILE,
    "pair_universe": PAIR_UNIVERSE,
    "quote_spread_hourly": QUOTE_SPREAD_HOURLY,
    "tvl_norm": TVL_NORM,
    "funding_rate_z": FUNDING_RATE_Z,
    "oi_change": OI_CHANGE,
    "sentiment_score": SENTIMENT_SCORE,
    "asof_funding": ASOF_FUNDING,
    "feature_matrix": FEATURE_MATRIX,
    "feature_refresh": FEATURE_MATRIX,
    "feature_coverage": FEATURE_COVERAGE,
    "funding_daily": FUNDING_DAILY,
    "default_strategy_signals": DEFAULT_STRATEGY_SIGNALS,
    "ema": EMA,
    "crossover_signals": CROSSOVER_SIGNALS,
    "stream_signals": STREAM_SIGNALS,
    "signal_outcomes": SIGNAL_OUTCOMES,
    "outcome_summary": OUTCOME_SUMMARY,
    "default_backtest": DEFAULT_BACKTEST,
    "unfilled_orders": UNFILLED_ORDERS,
    "order_fill_summary": ORDER_FILL_SUMMARY,
    "value_orders": VALUE_ORDERS,
    "fill_slippage": FILL_SLIPPAGE,
    "order_audit": ORDER_AUDIT,
    "walk_forward_splits": WALK_FORWARD_SPLITS,
    "stream_candles": STREAM_CANDLES,
    "live_default_signals": LIVE_DEFAULT_SIGNALS,
    "stream_sentiment": STREAM_SENTIMENT,
    "stream_unfilled_orders": STREAM_UNFILLED_ORDERS,
    "bot_profit_daily": BOT_PROFIT_DAILY,
    "dashboard_overview": DASHBOARD_OVERVIEW,
    "rolling_vwap": ROLLING_VWAP,
    "orders_in_outages": ORDERS_IN_OUTAGES,
}
