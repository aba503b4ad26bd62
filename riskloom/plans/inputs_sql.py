"""SQL fragments and expression builders for the DuckDB reference queries that the jobs are tested against.

They reimplement the business rules in plain SQL and share no code with the Spark jobs. Input tables are registered
as views of the same name, and timestamps are returned as timezone-naive UTC.
"""

EVENT_COLUMNS_SQL = "event_id, company_name, category, severity, confidence, published_at, country, source, description"
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
AS_OF = "DATE '2025-07-01'"

# Lookup table mapping known category and country aliases to their canonical values.
ALIASES_CTE = """
spellings AS (
    SELECT field_name, standard, unnest(keys) AS key FROM (VALUES
        ('category', 'cybersecurity', ['cybersecurity', 'cyber security', 'cyber']),
        ('category', 'legal_regulatory', ['legal regulatory', 'legal', 'regulatory']),
        ('category', 'financial', ['financial', 'financial distress', 'finance']),
        ('category', 'supply_chain', ['supply chain']),
        ('category', 'leadership', ['leadership', 'leadership change', 'management']),
        ('category', 'fraud_reputation', ['fraud reputation', 'fraud', 'reputation']),
        ('country', 'United States', ['usa', 'us', 'unitedstates']),
        ('country', 'United Kingdom', ['uk', 'unitedkingdom']),
        ('country', 'United Arab Emirates', ['uae', 'unitedarabemirates']),
        ('country', 'Australia', ['aus', 'australia']),
        ('country', 'India', ['india']),
        ('country', 'Japan', ['japan']),
        ('country', 'Germany', ['germany']),
        ('country', 'Singapore', ['singapore'])
    ) AS known(field_name, standard, keys)
)"""


def query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def to_utc(timestamp: str) -> str:
    """Convert a stored timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def lower(text: str) -> str:
    """Lowercase Unicode text. DuckDB's ``lower`` works per character, so it mishandles final sigma and dotted I."""
    return rf"lower(replace(regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i̇'))"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def clean_optional_text(text: str) -> str:
    """Normalize whitespace and convert null markers to null."""
    return f"CASE WHEN lower({normalize_whitespace(text)}) NOT IN ('', 'null', 'none', 'n/a') THEN {normalize_whitespace(text)} END"


def display_name(raw: str) -> str:
    """Clean a raw company name for display."""
    return f"nullif(trim({normalize_whitespace(raw)}, ','), '')"


def strip_legal_suffix(name: str) -> str:
    """Lowercase a display name and strip its trailing legal suffix."""
    suffix_regex = r"(^|[^\pL\pN_])(pvt\.? ?ltd|ltd|limited|inc|llc|llp|corp|co)\.? *$"
    return f"regexp_replace({lower(name)}, '{suffix_regex}', ' ')"


def company_key(name: str) -> str:
    """Derive the company match key from a display name."""
    return f"trim(regexp_replace({strip_legal_suffix(name)}, '[^a-z0-9]+', ' ', 'g'))"


def category_key(raw: str) -> str:
    """Normalize a raw category to its lookup key."""
    return normalize_whitespace(f"translate({lower(raw)}, '-_', '  ')")


def country_key(raw: str) -> str:
    """Normalize a raw country to its lookup key."""
    return f"regexp_replace({lower(raw)}, '[.{WHITESPACE_CHARS}]', '', 'g')"


def category(raw: str) -> str:
    """Look up the canonical category. Requires ``ALIASES_CTE``."""
    return f"(SELECT standard FROM spellings WHERE field_name = 'category' AND key = {category_key(raw)})"


def country(raw: str) -> str:
    """Look up the canonical country, falling back to the title-cased input. Requires ``ALIASES_CTE``."""
    tokens = rf"regexp_extract_all({clean_optional_text(raw)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    title_cased = f"array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN {tokens}], '')"
    canonical = f"(SELECT standard FROM spellings WHERE field_name = 'country' AND key = {country_key(raw)})"
    return f"coalesce({canonical}, {title_cased})"


def severity(raw: str) -> str:
    """Parse a severity string to an integer from 1 to 5, or null if invalid."""
    number = f"try_cast({normalize_whitespace(raw)} AS INT)"
    return f"CASE WHEN regexp_full_match({normalize_whitespace(raw)}, '[+-]?[0-9]+') AND {number} BETWEEN 1 AND 5 THEN {number} END"


def confidence(raw: str) -> str:
    """Parse a confidence string to a double from 0 to 1, or null if invalid."""
    number = f"try_cast({normalize_whitespace(raw)} AS DOUBLE)"
    decimal_regex = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({normalize_whitespace(raw)}, '{decimal_regex}') AND {number} BETWEEN 0 AND 1 THEN {number} END"


def parse_timestamp_candidates(raw: str) -> str:
    """Parse a string with each of the six timestamp formats, returning a list with null for each failed parse."""
    formats = {
        "%Y-%m-%dT%H:%M:%SZ": r"\d{4}-\d+-\d+T\d+:\d+:\d+Z",
        "%Y-%m-%d %H:%M:%S": r"\d{4}-\d+-\d+ \d+:\d+:\d+",
        "%Y/%m/%d %H:%M": r"\d{4}/\d+/\d+ \d+:\d+",
        "%d-%m-%Y": r"\d+-\d+-\d{4}",
        "%B %d, %Y": r"[A-Z]+ \d+, \d{4}",
        "%d %b %Y": r"\d+ [A-Z]{3} \d{4}",
    }
    candidates = [
        f"CASE WHEN regexp_full_match(t, '{regex}') AND t NOT LIKE '%0000%' THEN try_strptime(t, '{fmt}') END"
        for fmt, regex in formats.items()
    ]
    return (
        f"[[{', '.join(candidates)}] FOR t IN [upper({normalize_whitespace(raw)})]][1]"
    )


def weight(as_of: str = AS_OF) -> str:
    """Compute the recency weight of ``published_at`` as of the given date."""
    age_days = f"{as_of} - published_at::DATE"
    return f"CASE WHEN {age_days} <= 7 THEN 1.0 WHEN {age_days} <= 30 THEN 0.8 ELSE 0.6 END"


def score(as_of: str = AS_OF) -> str:
    """Compute an event's risk score as of the given date, using decimal arithmetic."""
    return f"least(100, round(severity * 20 * confidence::VARCHAR::DECIMAL(30, 20) * ({weight(as_of)}), 2))"


def mean_top_scores(scores: str) -> str:
    """Build an aggregate expression for the mean of the five highest non-null scores, rounded half up."""
    top_scores = f"max((({scores}) * 100)::BIGINT, 5)"
    return f"((2 * list_sum({top_scores}) + len({top_scores})) // nullif(2 * len({top_scores}), 0))::BIGINT / 100"


def level(risk_score: str) -> str:
    """Map a risk score to its risk level."""
    return f"CASE WHEN {risk_score} >= 70 THEN 'HIGH' WHEN {risk_score} >= 40 THEN 'MEDIUM' WHEN {risk_score} >= 0 THEN 'LOW' END"


def build_cleaning_ctes(reports: str) -> str:
    """Build the ``judged``, ``accepted``, ``names``, ``copies`` and ``kept`` CTEs for a relation of raw reports."""
    return f"""{ALIASES_CTE},
cleaned AS (
    SELECT r.* EXCLUDE ({EVENT_COLUMNS_SQL}), r AS raw,
        {clean_optional_text("r.event_id")} AS event_id,
        {display_name("r.company_name")} AS company_name,
        {category("r.category")} AS category,
        {severity("r.severity")} AS severity,
        {confidence("r.confidence")} AS confidence,
        list_any_value({parse_timestamp_candidates("r.published_at")}) AS published_at,
        {country("r.country")} AS country,
        {clean_optional_text("r.source")} AS source,
        {clean_optional_text("r.description")} AS description
    FROM {reports} AS r
),
judged AS MATERIALIZED (
    SELECT *, {company_key("company_name")} AS company_key,
        regexp_replace(lower(coalesce(description, '')), '[^a-z0-9 ]', '', 'g') AS description_key,
        company_key || '|' || category || '|' || description_key AS dedup_key,
        list_count([event_id, country, source])::INT AS completeness,
        CASE WHEN company_name IS NULL THEN 'missing_company'
            WHEN category IS NULL THEN 'unknown_category'
            WHEN severity IS NULL THEN 'invalid_severity'
            WHEN confidence IS NULL THEN 'invalid_confidence'
            WHEN published_at IS NULL THEN 'invalid_timestamp' END AS reason_code
    FROM cleaned
),
accepted AS (SELECT * FROM judged WHERE reason_code IS NULL),
names AS (
    SELECT company_key, company_name, count(*) AS name_reports,
        (sum(count(*)) OVER (PARTITION BY company_key))::BIGINT AS reports,
        count(*) OVER (PARTITION BY company_key) AS spellings
    FROM accepted GROUP BY company_key, company_name
    QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY count(*) DESC, min(report_id)) = 1
),
copies AS (
    SELECT accepted.* REPLACE (names.company_name AS company_name),
        count(*) OVER (PARTITION BY dedup_key) AS copies,
        first_value(report_id) OVER best_first AS kept_report_id,
        first_value(completeness) OVER best_first AS kept_completeness
    FROM accepted JOIN names USING (company_key)
    WINDOW best_first AS (PARTITION BY dedup_key ORDER BY completeness DESC, report_id)
),
kept AS (SELECT * FROM copies WHERE report_id = kept_report_id)"""


def build_scoring_ctes(events: str) -> str:
    """Build the ``scored`` and ``profiles`` CTEs for a relation of typed events."""
    return f"""
scored AS (
    SELECT *, ({AS_OF} - published_at::DATE)::INT AS days_old, ({weight()})::DOUBLE AS recency_weight,
        ({score()} * 100)::BIGINT / 100 AS event_risk_score
    FROM {events}
),
profiles AS (
    SELECT company_name, risk_score, {level("risk_score")} AS risk_level, event_count, top_categories, country
    FROM (SELECT company_name, {mean_top_scores("event_risk_score")} AS risk_score, count(*) AS event_count
          FROM scored GROUP BY ALL)
    JOIN (SELECT company_name, list(category ORDER BY n DESC, category)[1:3] AS top_categories
          FROM (SELECT company_name, category, count(*) AS n FROM scored GROUP BY ALL) GROUP BY ALL)
        USING (company_name)
    LEFT JOIN (SELECT company_name, first(country ORDER BY n DESC, country) AS country
               FROM (SELECT company_name, country, count(*) AS n FROM scored WHERE country IS NOT NULL GROUP BY ALL)
               GROUP BY company_name)
        USING (company_name)
)"""


REPORT_CTES = build_cleaning_ctes(
    f"(SELECT * REPLACE ({to_utc('received_at')} AS received_at) FROM raw_reports)"
)
INCIDENT_CTES = build_scoring_ctes(
    f"(SELECT * REPLACE ({to_utc('published_at')} AS published_at, {to_utc('stored_at')} AS stored_at) FROM incidents)"
)
