"""DuckDB statements that state what jobs return, used to test them.

Each statement runs over views named ``app_log``, ``db_changes`` and
``user_info`` and computes, by the most direct route (row_number for "first
of", a window list per (device, window end) for alerts), what the Spark job of
the same name returns with default parameters in zone UTC.
"""

# Posts, one per log_offset, with JSON-object test and day/hour in UTC.
_POSTS = """
posts AS (
  SELECT DISTINCT ON (log_offset) log_offset, received_ms, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_obj,
         strftime(make_timestamp(received_ms * 1000), '%Y-%m-%d') AS logDate,
         strftime(make_timestamp(received_ms * 1000), '%H') AS logHour
  FROM app_log
)"""


def _fields(names):
    return ", ".join(f"json_extract_string(body, '$.{n}') AS {n}" for n in names)


_STARTUP_FIELDS = ("mid", "uid", "appId", "area", "os", "channel", "logType", "version")
_EVENT_FIELDS = ("mid", "uid", "appId", "area", "os", "logType", "eventId", "pageId",
                 "nextPageId", "itemId")

_STARTUPS = _POSTS + f""",
startups AS (
  SELECT log_offset, {_fields(_STARTUP_FIELDS)}, received_ms AS ts, logDate, logHour
  FROM posts WHERE is_obj AND json_extract_string(body, '$.logType') = 'startup'
)"""

_EVENTS = _POSTS + f""",
events AS (
  SELECT log_offset, {_fields(_EVENT_FIELDS)}, received_ms AS ts, logDate, logHour
  FROM posts WHERE is_obj AND json_extract_string(body, '$.logType') = 'event'
)"""

_DAU = _STARTUPS + """,
dau AS (
  SELECT logDate, mid, uid, appId, area, os, channel, logType, version, ts, logHour FROM (
    SELECT *, row_number() OVER (PARTITION BY logDate, mid
                                 ORDER BY ts, uid NULLS LAST, log_offset) AS rn
    FROM startups WHERE mid <> '') WHERE rn = 1
)"""

_LOGS = _POSTS + """,
logs AS (
  SELECT log_offset, json_extract_string(body, '$.mid') AS mid,
         json_extract_string(body, '$.uid') AS uid,
         json_extract_string(body, '$.eventId') AS eventId, received_ms AS ts, logDate, logHour
  FROM posts
  WHERE is_obj AND json_extract_string(body, '$.logType') IN ('startup', 'event')
    AND json_extract_string(body, '$.mid') <> ''
)"""

# Inserted rows of a shop table, with their position in row_data.
_ROWS = """
rows_{t} AS (
  SELECT change_id, exec_ms, event_type, p AS pos, row_data[p + 1] AS m
  FROM db_changes, unnest(range(len(row_data))) AS r(p)
  WHERE db_name = 'shopdb' AND entry_type = 'ROWDATA' AND table_name = '{t}'
    AND event_type IN ({types})
)"""

_ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel",
                 "order_status", "payment_way", "user_id", "img_url", "total_amount",
                 "expire_time", "delivery_address", "create_time", "operate_time",
                 "tracking_no", "parent_order_id", "out_trade_no", "trade_body")

_CHECKED = "WITH " + _ROWS.format(t="order_info", types="'INSERT'") + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY change_id DESC, pos DESC) AS rn
    FROM rows_order_info WHERE coalesce(m['id'], '') <> '') WHERE rn = 1
),
checked AS (
  SELECT *, CASE
    WHEN coalesce(m['consignee'], '') = '' THEN 'empty_consignee'
    WHEN length(coalesce(m['consignee_tel'], '')) < 11 THEN 'short_phone'
    WHEN NOT regexp_full_match(coalesce(m['total_amount'], ''), '-?[0-9]+(\\.[0-9]{1,2})?')
      THEN 'bad_amount'
    WHEN NOT (regexp_full_match(coalesce(m['create_time'], ''),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND try_strptime(m['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      THEN 'bad_create_time'
  END AS reason FROM kept
),
accepted AS (
  SELECT """ + ", ".join(f"m['{f}'] AS {f}" for f in _ORDER_FIELDS if f != "total_amount") + """,
         CAST(m['total_amount'] AS DECIMAL(16,2)) AS total_amount,
         substring(m['create_time'], 1, 10) AS create_date,
         substring(m['create_time'], 12, 2) AS create_hour, exec_ms, change_id
  FROM checked WHERE reason IS NULL
)"""

_LINES = _ROWS.format(t="order_detail", types="'INSERT'") + """,
lines AS (
  SELECT m['id'] AS id, m['order_id'] AS order_id, m['sku_name'] AS sku_name,
         m['sku_id'] AS sku_id, m['order_price'] AS order_price, m['sku_num'] AS sku_num, exec_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY change_id DESC, pos DESC) rn
        FROM rows_order_detail WHERE coalesce(m['id'], '') <> '') WHERE rn = 1
)"""

_SALES = _CHECKED + ", " + _LINES + """,
sales AS (
  SELECT d.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
         d.sku_id, u.gender AS user_gender,
         CAST(trunc(date_diff('day', u.birthday, CAST(o.create_date AS DATE)) / 365.0) AS INTEGER)
           AS user_age,
         u.user_level, TRY_CAST(d.order_price AS DECIMAL(16,2)) AS sku_price, d.sku_name,
         o.create_date AS dt
  FROM lines d JOIN accepted o ON d.order_id = o.id
       AND d.exec_ms BETWEEN o.exec_ms - 1800000 AND o.exec_ms + 1800000
  JOIN user_info u ON CAST(u.id AS VARCHAR) = o.user_id
)"""


def _alert_windows(slide: int) -> str:
    n = 300000 // slide
    return _EVENTS + f""",
ev AS (SELECT log_offset, mid, uid, eventId, itemId, ts FROM events WHERE mid <> ''),
placed AS (SELECT ev.*, k * {slide} AS window_end
           FROM ev, unnest(range(ts // {slide} + 1, ts // {slide} + {n + 1})) AS r(k)),
windows AS (
  SELECT mid, window_end,
    list_sort(coalesce(list_distinct(list(uid) FILTER (WHERE eventId = 'coupon' AND uid <> '')), []))
      AS uids,
    list_sort(coalesce(list_distinct(list(itemId) FILTER (WHERE eventId = 'coupon')), []))
      AS itemIds,
    list(eventId ORDER BY ts, log_offset) AS events,
    coalesce(bool_or(eventId = 'clickItem'), false) AS clicked
  FROM placed GROUP BY mid, window_end
)"""


_ALERTS = _alert_windows(3000) + """,
alerts AS (
  SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS id, mid, uids, itemIds, events,
         window_end AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY mid, window_end // 60000
                                     ORDER BY window_end DESC) AS rn
        FROM windows WHERE len(uids) >= 3 AND NOT clicked) WHERE rn = 1
)"""

ORACLES: dict[str, str] = {
    "daily_active_devices": "WITH " + _DAU + " SELECT * FROM dau",
    "dau_backfill": "WITH " + _DAU + " SELECT * FROM dau WHERE logDate BETWEEN '2024-03-04' AND '2024-03-17'",
    "dau_unseen": "WITH " + _DAU + " SELECT * FROM dau WHERE ts >= 1710115200000",
    "startup_log_table": "WITH " + _STARTUPS + " SELECT * FROM startups",
    "event_log_table": "WITH " + _EVENTS + " SELECT * FROM events",
    "hourly_active_devices": "WITH " + _LOGS + """
        SELECT logDate, logHour, count(DISTINCT mid) AS devices FROM logs GROUP BY ALL""",
    "device_accounts_daily": "WITH " + _LOGS + """
        SELECT logDate, mid, count(DISTINCT CASE WHEN uid <> '' THEN uid END) AS accounts,
               count(*) AS logs, count(*) FILTER (WHERE eventId = 'coupon') AS coupon_events,
               count(DISTINCT CASE WHEN uid <> '' AND eventId = 'coupon' THEN uid END)
                 AS coupon_accounts
        FROM logs GROUP BY ALL""",
    "event_counts_hourly": "WITH " + _EVENTS + """
        SELECT logDate, logHour, eventId, count(*) AS events, count(DISTINCT mid) AS devices
        FROM events GROUP BY ALL""",
    "page_transitions": "WITH " + _EVENTS + """
        SELECT logDate, pageId, nextPageId, count(*) AS moves, count(DISTINCT mid) AS devices
        FROM events WHERE pageId IS NOT NULL AND nextPageId IS NOT NULL GROUP BY ALL""",
    "top_clicked_items": "WITH " + _EVENTS + """,
        c AS (SELECT logDate, itemId, count(*) AS clicks FROM events
              WHERE eventId = 'clickItem' AND itemId IS NOT NULL GROUP BY ALL)
        SELECT logDate, CAST(rank AS INTEGER) AS rank, itemId, clicks FROM (
          SELECT *, row_number() OVER (PARTITION BY logDate ORDER BY clicks DESC, itemId) AS rank
          FROM c) WHERE rank <= 10""",
    "dau_by_attribute": "WITH " + _DAU + """
        SELECT logDate, os AS value, count(*) AS devices FROM dau GROUP BY ALL""",
    "new_devices_by_channel": "WITH " + _STARTUPS + """
        SELECT logDate AS day, channel, count(*) AS new_devices FROM (
          SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, uid NULLS LAST, log_offset) rn
          FROM startups WHERE mid <> '') WHERE rn = 1 GROUP BY ALL""",
    "new_device_retention": "WITH " + _DAU + """,
        cohort AS (SELECT mid, min(logDate) AS cohort_day FROM dau GROUP BY mid),
        sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohort GROUP BY ALL),
        last AS (SELECT max(logDate) AS last_day FROM dau)
        SELECT s.cohort_day, CAST(k AS INTEGER) AS day_offset, s.cohort_size,
          (SELECT count(*) FROM cohort c JOIN dau d ON c.mid = d.mid
           WHERE c.cohort_day = s.cohort_day
             AND CAST(d.logDate AS DATE) = CAST(s.cohort_day AS DATE) + CAST(k AS INTEGER)) AS retained
        FROM sizes s, unnest(range(1, 8)) AS r(k), last
        WHERE CAST(s.cohort_day AS DATE) + CAST(k AS INTEGER) <= CAST(last.last_day AS DATE)""",
    "log_quality_report": "WITH " + _POSTS + """
        SELECT logDate AS day, CASE
            WHEN NOT is_obj THEN 'bad_json'
            WHEN coalesce(json_extract_string(body, '$.logType') NOT IN ('startup', 'event'), true)
              THEN 'bad_type'
            WHEN coalesce(json_extract_string(body, '$.mid'), '') = '' THEN 'no_mid'
            WHEN json_exists(body, '$.ts') THEN 'client_ts'
            ELSE 'ok' END AS status, count(*) AS posts
        FROM posts GROUP BY ALL""",
    "late_log_rows": "WITH " + _POSTS + """,
        lagged AS (SELECT logDate, greatest(coalesce(max(received_ms) OVER (
            ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - received_ms, 0), 0)
            AS lag FROM posts)
        SELECT logDate AS day, count(*) AS posts, count(*) FILTER (WHERE lag > 300000) AS late_posts,
               max(lag) AS max_lag_ms FROM lagged GROUP BY ALL""",
    "coupon_alerts": "WITH " + _ALERTS + " SELECT * FROM alerts",
    "alert_backfill": "WITH " + _ALERTS + """ SELECT * FROM alerts
        WHERE strftime(make_timestamp(ts * 1000), '%Y-%m-%d') BETWEEN '2024-03-04' AND '2024-03-17'""",
    "alerts_daily_summary": "WITH " + _ALERTS + """
        SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day, count(DISTINCT id) AS alerts,
               count(DISTINCT mid) AS devices, count(DISTINCT u) AS accounts
        FROM alerts, unnest(uids) AS r(u) GROUP BY ALL""",
    "coupon_alert_windows": "WITH " + _alert_windows(3000) + """
        SELECT mid, window_end, uids, itemIds, events FROM windows
        WHERE len(uids) >= 3 AND NOT clicked""",
    "device_window_profile": "WITH " + _alert_windows(60000) + """
        SELECT mid, window_end, uids, itemIds, events, CAST(len(uids) AS INTEGER) AS coupon_accounts,
               clicked FROM windows""",
    "order_capture": "WITH " + _ROWS.format(t="order_info", types="'INSERT'") + ", "
        + _ROWS.format(t="order_detail", types="'INSERT'") + """
        SELECT DISTINCT change_id, CAST(pos AS INTEGER) AS pos, 'order' AS topic, exec_ms,
               CAST(to_json(m) AS VARCHAR) AS value
        FROM rows_order_info
        UNION
        SELECT DISTINCT change_id, CAST(pos AS INTEGER), 'order_detail', exec_ms,
               CAST(to_json(m) AS VARCHAR) FROM rows_order_detail""",
    "order_ingest": _CHECKED + """
        SELECT """ + ", ".join(
            "substring(consignee, 1, 1) || '**' AS consignee" if f == "consignee" else
            "substring(consignee_tel, 1, 3) || '****' || substring(consignee_tel, 8, 4) AS consignee_tel"
            if f == "consignee_tel" else f for f in _ORDER_FIELDS) + """, create_date, create_hour
        FROM accepted""",
    "order_rejects": _CHECKED + """
        SELECT change_id, CAST(pos AS INTEGER) AS pos, m['id'] AS id, reason,
               CAST(to_json(m) AS VARCHAR) AS value FROM checked WHERE reason IS NOT NULL
        UNION
        SELECT DISTINCT change_id, CAST(pos AS INTEGER), m['id'], 'missing_id', CAST(to_json(m) AS VARCHAR)
        FROM rows_order_info WHERE coalesce(m['id'], '') = ''""",
    "order_state_merge": "WITH " + _ROWS.format(t="order_info", types="'INSERT', 'UPDATE', 'DELETE'")
        + """
        SELECT m['id'] AS id, m['user_id'] AS user_id, m['order_status'] AS order_status,
               m['payment_way'] AS payment_way, m['total_amount'] AS total_amount,
               m['create_time'] AS create_time, m['operate_time'] AS operate_time,
               m['tracking_no'] AS tracking_no, change_id AS last_change_id, exec_ms AS last_exec_ms
        FROM (SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY change_id DESC, pos DESC) rn
              FROM rows_order_info WHERE coalesce(m['id'], '') <> '')
        WHERE rn = 1 AND event_type <> 'DELETE'""",
    "revenue_by_province": _CHECKED + """
        SELECT create_date, province_id, count(*) AS orders,
               CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount FROM accepted GROUP BY ALL""",
    "user_order_summary": _CHECKED + """
        SELECT a.user_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount,
               min(a.create_time) AS first_order, max(a.create_time) AS last_order,
               any_value(u.user_level) AS user_level, any_value(u.gender) AS gender
        FROM accepted a LEFT JOIN user_info u ON CAST(u.id AS VARCHAR) = a.user_id
        GROUP BY a.user_id""",
    "sale_detail": _SALES + " SELECT * FROM sales",
    "sale_detail_backfill": _SALES + " SELECT * FROM sales WHERE dt BETWEEN '2024-03-04' AND '2024-03-17'",
    "sale_detail_by_age": _SALES + """
        SELECT dt, user_age, count(*) AS lines,
               CAST(coalesce(sum(sku_price), 0) AS DECIMAL(18,2)) AS amount FROM sales GROUP BY ALL""",
    "sale_detail_by_gender": _SALES + """
        SELECT dt, user_gender, count(*) AS lines,
               CAST(coalesce(sum(sku_price), 0) AS DECIMAL(18,2)) AS amount FROM sales GROUP BY ALL""",
    "sale_detail_search": _SALES + """
        SELECT * FROM sales WHERE dt = '2024-03-17' AND contains(lower(sku_name), 'earbuds')""",
    "order_detail_match": _CHECKED + ", " + _LINES + """
        SELECT coalesce(d.order_id, a.id) AS order_id, d.id AS order_detail_id,
               CASE WHEN d.id IS NULL THEN 'order_only' WHEN a.id IS NOT NULL THEN 'matched'
                    ELSE 'line_only' END AS status
        FROM lines d FULL OUTER JOIN accepted a ON d.order_id = a.id""",
    "line_arrival_gaps": _CHECKED + ", " + _LINES + """
        SELECT CAST(floor((d.exec_ms - a.exec_ms) / 60000) AS BIGINT) AS gap_minute, count(*) AS lines,
               count(*) FILTER (WHERE abs(d.exec_ms - a.exec_ms) <= 1800000) AS within_bound
        FROM lines d JOIN accepted a ON d.order_id = a.id GROUP BY ALL""",
    "sku_daily_sales": _CHECKED + ", " + _LINES + """,
        m AS (SELECT a.create_date, d.sku_id,
                CASE WHEN regexp_full_match(d.sku_num, '-?[0-9]+') THEN TRY_CAST(d.sku_num AS BIGINT) END
                  AS units,
                CASE WHEN regexp_full_match(d.order_price, '-?[0-9]+(\\.[0-9]+)?')
                     THEN TRY_CAST(d.order_price AS DECIMAL(16,2)) END AS price
              FROM lines d JOIN accepted a ON d.order_id = a.id)
        SELECT create_date, sku_id, count(*) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
               CAST(coalesce(sum(price * units), 0) AS DECIMAL(20,2)) AS amount FROM m GROUP BY ALL""",
    "order_status_daily": "WITH " + _ROWS.format(t="order_info", types="'INSERT', 'UPDATE', 'DELETE'")
        + """,
        st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m['id']
                                     ORDER BY change_id DESC, pos DESC) rn
              FROM rows_order_info WHERE coalesce(m['id'], '') <> '')
              WHERE rn = 1 AND event_type <> 'DELETE')
        SELECT substring(m['create_time'], 1, 10) AS create_date, m['order_status'] AS order_status,
               count(*) AS orders FROM st GROUP BY ALL""",
    "user_dimension_scan": """
        SELECT id, login_name, user_level, birthday, gender,
               CAST(trunc(date_diff('day', birthday, DATE '2024-03-17') / 365.0) AS INTEGER) AS user_age
        FROM user_info""",
}

_TOTALS_INPUTS = _DAU + ", " + _CHECKED[len("WITH "):]

ORACLES["daily_totals"] = "WITH " + _TOTALS_INPUTS + """,
    days AS (SELECT logDate AS day FROM dau UNION SELECT create_date FROM accepted),
    firsts AS (SELECT mid, min(logDate) AS day FROM dau GROUP BY mid)
    SELECT d.day,
      (SELECT count(*) FROM dau WHERE logDate = d.day) AS dau,
      (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_devices,
      CAST(coalesce((SELECT sum(total_amount) FROM accepted a WHERE a.create_date = d.day), 0)
           AS DECIMAL(18,2)) AS order_amount
    FROM days d"""

ORACLES["dashboard_totals"] = "WITH " + _TOTALS_INPUTS + """,
    firsts AS (SELECT mid, min(logDate) AS day FROM dau GROUP BY mid)
    SELECT 1 AS pos, 'dau' AS id, '新增日活' AS name,
           CAST((SELECT count(*) FROM dau WHERE logDate = '2024-03-17') AS VARCHAR) AS value
    UNION ALL
    SELECT 2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM firsts WHERE day = '2024-03-17') AS VARCHAR)
    UNION ALL
    SELECT 3, 'order_amount', '新增交易额',
           CAST(CAST(coalesce((SELECT sum(total_amount) FROM accepted WHERE create_date = '2024-03-17'), 0)
                AS DECIMAL(38,2)) AS VARCHAR)"""

ORACLES["dau_vs_yesterday"] = "WITH " + _DAU + """
    SELECT coalesce((SELECT map_from_entries(list((logHour, n))) FROM
              (SELECT logHour, count(*) AS n FROM dau WHERE logDate = '2024-03-17' GROUP BY ALL)), MAP {})
             AS today,
           coalesce((SELECT map_from_entries(list((logHour, n))) FROM
              (SELECT logHour, count(*) AS n FROM dau WHERE logDate = '2024-03-16' GROUP BY ALL)), MAP {})
             AS yesterday"""

ORACLES["revenue_vs_yesterday"] = _CHECKED + """
    SELECT coalesce((SELECT map_from_entries(list((create_hour, v))) FROM
              (SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS v FROM accepted
               WHERE create_date = '2024-03-17' GROUP BY ALL)), MAP {}) AS today,
           coalesce((SELECT map_from_entries(list((create_hour, v))) FROM
              (SELECT create_hour, CAST(sum(total_amount) AS DOUBLE) AS v FROM accepted
               WHERE create_date = '2024-03-16' GROUP BY ALL)), MAP {}) AS yesterday"""

ORACLES["log_intake"] = "WITH " + _POSTS + """
    SELECT log_offset,
           CASE WHEN json_extract_string(body, '$.logType') = 'startup' THEN 'startup' ELSE 'event' END
             AS topic,
           '{' || list_aggr(list_transform(list_filter(json_keys(body), lambda k: k <> 'ts'),
                   lambda k: CAST(to_json(k) AS VARCHAR) || ':'
                        || CAST(json_extract(body, '$."' || k || '"') AS VARCHAR))
                   || ['"ts":' || CAST(received_ms AS VARCHAR)], 'string_agg', ',') || '}'
             AS stamped,
           logDate AS dt
    FROM posts WHERE is_obj"""

_STATE = """
state_{t} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m['id'] ORDER BY change_id DESC, pos DESC) rn
                 FROM rows_{t} WHERE coalesce(m['id'], '') <> '')
  WHERE rn = 1 AND event_type <> 'DELETE'
)"""
_ALL_CHANGES = "'INSERT', 'UPDATE', 'DELETE'"

# Every log of a device and account with the last startup before it, unless a pause lies between.
_SESSIONS = _POSTS + """,
logs AS (
  SELECT log_offset, json_extract_string(body, '$.mid') AS mid,
         nullif(json_extract_string(body, '$.uid'), '') AS uid, json_extract_string(body, '$.logType') AS logType,
         json_extract_string(body, '$.eventId') AS eventId, json_extract_string(body, '$.channel') AS channel,
         received_ms AS ts
  FROM posts WHERE is_obj AND json_extract_string(body, '$.logType') IN ('startup', 'event')
    AND json_extract_string(body, '$.mid') <> ''
),
marked AS (
  SELECT *, CASE WHEN logType = 'startup' THEN log_offset
                 WHEN ts - lag(ts) OVER (PARTITION BY mid, uid ORDER BY ts, log_offset) > 1800000 THEN -1 END AS mark
  FROM logs
),
placed AS (
  SELECT * FROM (SELECT *, last_value(mark IGNORE NULLS) OVER (PARTITION BY mid, uid ORDER BY ts, log_offset
                           ROWS UNBOUNDED PRECEDING) AS session_id FROM marked)
  WHERE session_id >= 0
)"""

_ATTRIBUTED = _STARTUPS + ", " + _CHECKED[len("WITH "):] + """,
attributed AS (
  SELECT o.id AS order_id, o.user_id, o.create_time, o.total_amount, s.log_offset AS startup_offset,
         s.ts AS startup_ms, s.mid, s.channel, s.area, s.os, s.version
  FROM accepted o LEFT JOIN startups s ON s.uid = o.user_id AND s.uid <> ''
       AND s.ts <= epoch_ms(CAST(o.create_time AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC NULLS LAST, s.log_offset DESC) = 1
)"""

ORACLES["device_sessions"] = "WITH " + _SESSIONS + """,
    counts AS (SELECT session_id, map_from_entries(list((eventId, n))) AS event_counts FROM (
        SELECT session_id, eventId, count(*) AS n FROM placed
        WHERE logType = 'event' AND eventId IS NOT NULL GROUP BY ALL) GROUP BY session_id)
    SELECT p.session_id, any_value(mid) AS mid, any_value(uid) AS uid,
           strftime(make_timestamp(min(ts) * 1000), '%Y-%m-%d') AS logDate, min(ts) AS start_ms, max(ts) AS end_ms,
           max(ts) - min(ts) AS length_ms, count(*) FILTER (WHERE logType = 'event') AS events,
           coalesce(any_value(event_counts), MAP {}) AS event_counts
    FROM placed p LEFT JOIN counts c ON p.session_id = c.session_id GROUP BY p.session_id"""

ORACLES["order_attribution"] = "WITH " + _ATTRIBUTED + " SELECT * FROM attributed"

ORACLES["conversion_funnel"] = "WITH " + _ATTRIBUTED + ", " + _SESSIONS[len(_POSTS) + 2:] + """,
    clicks AS (SELECT session_id, min((ts, log_offset)) AS clicked FROM placed WHERE eventId = 'clickItem' GROUP BY ALL),
    carts AS (SELECT p.session_id, min(ts) AS ts FROM placed p JOIN clicks c ON p.session_id = c.session_id
              WHERE eventId = 'addCart' AND (ts, log_offset) > clicked GROUP BY ALL),
    bought AS (SELECT DISTINCT session_id FROM carts JOIN attributed ON startup_offset = session_id
               WHERE epoch_ms(CAST(create_time AS TIMESTAMP)) // 1000 >= ts // 1000)
    SELECT strftime(make_timestamp(p.ts * 1000), '%Y-%m-%d') AS logDate, channel, count(*) AS sessions,
           count(clicks.session_id) AS clicked, count(carts.session_id) AS carted, count(bought.session_id) AS ordered
    FROM placed p LEFT JOIN clicks ON clicks.session_id = log_offset LEFT JOIN carts ON carts.session_id = log_offset
         LEFT JOIN bought ON bought.session_id = log_offset
    WHERE logType = 'startup' GROUP BY ALL"""

ORACLES["order_status_history"] = "WITH " + _ROWS.format(t="order_info", types=_ALL_CHANGES) + """,
    once AS (SELECT DISTINCT ON (change_id, pos) m['id'] AS id, m['order_status'] AS status, event_type = 'DELETE' AS gone,
                    change_id, pos, exec_ms FROM rows_order_info WHERE coalesce(m['id'], '') <> ''),
    flagged AS (SELECT *, NOT gone AND (coalesce(lag(gone) OVER w, true)
                       OR lag(status) OVER w IS DISTINCT FROM status) AS begins
                FROM once WINDOW w AS (PARTITION BY id ORDER BY change_id, pos)),
    numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER w AS seq, lead(exec_ms) OVER w AS next_ms,
                        coalesce(lead(gone) OVER w, false) AS next_gone
                 FROM flagged WINDOW w AS (PARTITION BY id ORDER BY change_id, pos))
    SELECT id, CAST(seq AS INTEGER) AS seq, any_value(status) AS order_status, min_by(exec_ms, (change_id, pos)) AS from_ms,
           arg_max_null(next_ms, (change_id, pos)) AS to_ms, max_by(next_gone, (change_id, pos)) AS deleted
    FROM numbered WHERE NOT gone GROUP BY id, seq"""

ORACLES["order_funnel_daily"] = "WITH " + _ROWS.format(t="order_info", types=_ALL_CHANGES) + ", " \
    + _STATE.format(t="order_info") + """
    SELECT substring(m['create_time'], 1, 10) AS create_date, count(*) AS created,
           count(*) FILTER (WHERE m['order_status'] IN ('1002', '1004')) AS paid,
           count(*) FILTER (WHERE m['order_status'] = '1004') AS shipped,
           count(*) FILTER (WHERE m['order_status'] = '1003') AS cancelled
    FROM state_order_info GROUP BY ALL"""

ORACLES["bought_together"] = _CHECKED + ", " + _LINES + """,
    items AS (SELECT DISTINCT d.order_id, d.sku_id FROM lines d JOIN accepted a ON d.order_id = a.id WHERE d.sku_id <> ''),
    single AS (SELECT sku_id, count(*) AS n FROM items GROUP BY ALL)
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
           count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
         JOIN single x ON x.sku_id = a.sku_id JOIN single y ON y.sku_id = b.sku_id GROUP BY ALL"""

ORACLES["abandoned_carts"] = _CHECKED + ", " + _LINES + ", " + _ROWS.format(t="cart_info", types=_ALL_CHANGES) + ", " \
    + _STATE.format(t="cart_info") + """,
    carts AS (SELECT m['id'] AS cart_id, m['user_id'] AS user_id, m['sku_id'] AS sku_id, m['sku_name'] AS sku_name,
                     m['cart_price'] AS cart_price, m['sku_num'] AS sku_num, m['create_time'] AS create_time
              FROM state_cart_info)
    SELECT * FROM carts c WHERE NOT EXISTS (
        SELECT 1 FROM accepted a JOIN lines d ON d.order_id = a.id
        WHERE a.user_id = c.user_id AND d.sku_id = c.sku_id AND c.user_id <> '' AND c.sku_id <> ''
          AND (try_strptime(c.create_time, '%Y-%m-%d %H:%M:%S') IS NULL OR a.create_time >= c.create_time))"""

ORACLES["payment_reconciliation"] = "WITH " + _ROWS.format(t="order_info", types=_ALL_CHANGES) + ", " \
    + _STATE.format(t="order_info") + ", " + _ROWS.format(t="payment_info", types=_ALL_CHANGES) + ", " \
    + _STATE.format(t="payment_info") + """,
    money AS (SELECT nullif(m['order_id'], '') AS order_id, CASE WHEN regexp_full_match(m['total_amount'],
                '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) END AS amount
              FROM state_payment_info),
    paid AS (SELECT order_id, count(*) AS payments,
                    CASE WHEN count(amount) = count(*) THEN CAST(sum(amount) AS DECIMAL(26,2)) END AS paid_amount
             FROM money GROUP BY ALL),
    orders AS (SELECT m['id'] AS id, m['order_status'] AS order_status, CASE WHEN regexp_full_match(m['total_amount'],
                '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(m['total_amount'] AS DECIMAL(16,2)) END AS order_amount
               FROM state_order_info)
    SELECT coalesce(id, order_id) AS order_id, order_status, order_amount, coalesce(payments, 0) AS payments, paid_amount,
           CASE WHEN id IS NULL THEN 'no_order'
                WHEN payments IS NULL AND order_status IN ('1002', '1004') THEN 'missing_payment'
                WHEN payments IS NULL THEN 'open' WHEN payments > 1 THEN 'repeated_payment'
                WHEN order_status IN ('1002', '1004') THEN
                  CASE WHEN order_amount = paid_amount THEN 'settled' ELSE 'wrong_amount' END
                ELSE 'not_paid' END AS result
    FROM orders FULL OUTER JOIN paid ON id = order_id"""
