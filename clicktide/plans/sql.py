"""DuckDB SQL fragments shared across queries."""


def floor_to_sql(time_expr: str, step_ms: int, offset_ms: int = 0) -> str:
    return f"({time_expr} - (({time_expr} - {offset_ms}) % {step_ms} + {step_ms}) % {step_ms})"


def assign_windows_sql(
    relation: str, size_ms: int, slide_ms: int, offset_ms: int = 0
) -> str:
    """Build a subquery that emits each row once per window containing it, dropping null timestamps."""
    return f"""(
    SELECT * EXCLUDE (back),
           {floor_to_sql("ts_ms", slide_ms, offset_ms)} - back * {slide_ms} AS window_start_ms,
           window_start_ms + {size_ms} AS window_end_ms
    FROM (SELECT *, unnest(range({size_ms // slide_ms})) AS back FROM {relation} WHERE ts_ms IS NOT NULL))"""


def with_high_water(relation: str) -> str:
    """Build a subquery that adds the high-water mark (max event time of earlier arrivals), dropping null timestamps."""
    return f"""(
    SELECT *, max(ts_ms) OVER (ORDER BY seq {PRECEDING_ROWS_FRAME}) AS high_water_ms FROM {relation} WHERE ts_ms IS NOT NULL)"""


def parse_clicks_sql(relation: str) -> str:
    """Build a subquery that parses click lines into fields; ``ts_ms`` is null for invalid lines."""
    return rf"""(
    SELECT *, fields[1] AS user_id, fields[2] AS url,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END AS ts_ms
    FROM (SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                     FOR field IN string_split(line, ',')] AS fields
          FROM {relation}))"""


def explode_words_sql(relation: str) -> str:
    """Build a subquery that explodes each ``line`` into one row per word, with its position in ``word_no``."""
    return f"""(
    SELECT *, unnest(words) AS word, CAST(generate_subscripts(words, 1) AS INTEGER) AS word_no
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words
          FROM {relation} WHERE line = '' OR rtrim(line, ' ') <> ''))"""


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

USER_VIEWS = "(SELECT * FROM page_views WHERE user_id IS NOT NULL)"
TIMED_USER_VIEWS = (
    "(SELECT * FROM page_views WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
)
TIMED_URL_VIEWS = (
    "(SELECT * FROM page_views WHERE url IS NOT NULL AND ts_ms IS NOT NULL)"
)
TIMED_ORDERS = "(SELECT DISTINCT * FROM order_feed WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)"
BOTH_CLICK_FEEDS = "(SELECT 'web' AS feed, * FROM web_lines UNION ALL SELECT 'mobile', * FROM mobile_lines)"

VISITOR_COUNT = "count(DISTINCT user_id) + CAST(bool_or(user_id IS NULL) AS BIGINT)"

IS_PRINTABLE = "ts_ms >= epoch_ms(TIMESTAMP '1900-01-01') AND ts_ms < epoch_ms(TIMESTAMP '10000-01-01')"
VIEW_TEXT = r"""
    'Event{userID=''' || coalesce(user_id, 'null') || ''', urls=''' || coalesce(url, 'null') || ''', timestamp='
    || regexp_replace(strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}'"""
