"""The same queries stated in plain SQL for DuckDB, used to cross-check the Spark jobs.

Each constant reads the raw tables as views named after them (claim_feed,
member_feed, provider_feed, ...) and uses the jobs' default run time. Shared
steps are composed as common table expressions.
"""

from __future__ import annotations

from claimlake.layouts import CLAIMS, FEEDS, MEMBERS, PROVIDERS
from claimlake.operators.marts import FACT_COLUMNS, MEMBER_DIM_COLUMNS, PROVIDER_DIM_COLUMNS

AS_OF_DATE = "DATE '2026-07-01'"
AS_OF_TS = "TIMESTAMP '2026-07-01 00:00:00'"

_DATE_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"
_AMOUNT_RE = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_DATE_RE}') THEN TRY_CAST(concat("
        f"regexp_extract({col}, '{_DATE_RE}', 1), '-', "
        f"lpad(regexp_extract({col}, '{_DATE_RE}', 2), 2, '0'), '-', "
        f"lpad(regexp_extract({col}, '{_DATE_RE}', 3), 2, '0')) AS DATE) END"
    )


def amount_sql(col: str) -> str:
    return (
        f"CASE WHEN trim({col}) = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match(trim({col}), '{_AMOUNT_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )


def _latest(feed: str, key: str, rest: list[str]) -> str:
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in rest + ["source_file"])
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY landed_at DESC, {ties}) AS _rn FROM {feed}) WHERE _rn = 1"
    )


_CLAIM_REST = ["patient_id", "provider_id", "diagnosis_code", "procedure_code", "amount", "service_date", "claim_status"]
_MEMBER_REST = ["first_name", "last_name", "date_of_birth", "gender", "address", "city", "state", "zip_code",
                "phone", "email", "plan_type", "enrollment_date", "status"]
_PROVIDER_REST = ["npi", "provider_name", "specialty", "provider_type", "address", "city", "state", "zip_code",
                  "phone", "email", "network_status", "credential_date"]

def staged_claims_sql(source: str = "claim_feed", load_date: str = AS_OF_DATE) -> str:
    return f"""
SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code,
       {amount_sql('amount')} AS amount, {date_sql('service_date')} AS service_date,
       claim_status, {load_date} AS load_date
FROM ({_latest(source, 'claim_id', _CLAIM_REST)})
"""


STAGED_CLAIMS_SQL = staged_claims_sql()

STAGED_MEMBERS_SQL = f"""
SELECT member_id, first_name, last_name, {date_sql('date_of_birth')} AS date_of_birth, gender, address,
       city, state, zip_code, phone, email, plan_type, {date_sql('enrollment_date')} AS enrollment_date,
       status, {AS_OF_DATE} AS load_date
FROM ({_latest('member_feed', 'member_id', _MEMBER_REST)})
"""

STAGED_PROVIDERS_SQL = f"""
SELECT provider_id, npi, provider_name, specialty, provider_type, address, city, state, zip_code, phone,
       email, network_status, {date_sql('credential_date')} AS credential_date, {AS_OF_DATE} AS load_date
FROM ({_latest('provider_feed', 'provider_id', _PROVIDER_REST)})
"""

_STAGED_CTES = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL}),
     stg_members AS ({STAGED_MEMBERS_SQL}),
     stg_providers AS ({STAGED_PROVIDERS_SQL})
"""


def _years(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('day', {a}, {b}) / 365.25) AS INTEGER)"


_FACT_BODY = f"""
SELECT c.claim_id, c.patient_id AS member_id, c.provider_id, c.diagnosis_code, c.procedure_code,
       c.amount AS claim_amount, c.claim_status, c.service_date,
       {_years('m.date_of_birth', 'c.service_date')} AS member_age_at_service,
       m.plan_type AS member_plan_type, p.specialty AS provider_specialty,
       p.network_status AS provider_network_status,
       CAST(date_diff('day', c.service_date, {AS_OF_DATE}) AS INTEGER) AS days_to_process,
       {AS_OF_TS} AS load_timestamp,
       CAST(year(c.service_date) AS INTEGER) AS service_year,
       CAST(month(c.service_date) AS INTEGER) AS service_month
FROM stg_claims c
LEFT JOIN stg_members m ON c.patient_id = m.member_id
LEFT JOIN stg_providers p ON c.provider_id = p.provider_id
"""

CLAIMS_FACT_SQL = _STAGED_CTES + _FACT_BODY

_FACT_CTES = _STAGED_CTES + f", fact AS ({_FACT_BODY})"

_MEMBER_DIM_BODY = f"""
SELECT member_id, concat_ws(' ', first_name, last_name) AS full_name, date_of_birth,
       {_years('date_of_birth', AS_OF_DATE)} AS age, gender,
       concat_ws(', ', address, city, state, zip_code) AS full_address, city, state, zip_code,
       phone AS contact_phone, email AS contact_email, plan_type, enrollment_date, status,
       status = 'active' AS is_active, {AS_OF_TS} AS load_timestamp
FROM stg_members
"""

MEMBER_DIMENSION_SQL = f"WITH stg_members AS ({STAGED_MEMBERS_SQL})" + _MEMBER_DIM_BODY

_PROVIDER_DIM_BODY = f"""
SELECT provider_id, npi, provider_name, specialty, provider_type,
       concat_ws(', ', address, city, state, zip_code) AS full_address, city, state, zip_code,
       phone AS contact_phone, email AS contact_email, network_status,
       network_status = 'in-network' AS is_in_network, credential_date,
       {_years('credential_date', AS_OF_DATE)} AS years_credentialed, {AS_OF_TS} AS load_timestamp
FROM stg_providers
"""

PROVIDER_DIMENSION_SQL = f"WITH stg_providers AS ({STAGED_PROVIDERS_SQL})" + _PROVIDER_DIM_BODY

_VALID = "(claim_amount IS NOT NULL AND NOT isnan(claim_amount))"


def _top(col: str) -> str:
    return f"""
SELECT service_date, {col} AS v FROM (
  SELECT service_date, {col}, row_number() OVER (PARTITION BY service_date ORDER BY count(*) DESC, {col} ASC) AS r
  FROM fact WHERE service_date IS NOT NULL AND {col} IS NOT NULL GROUP BY service_date, {col}) WHERE r = 1
"""


CLAIMS_SUMMARY_SQL = _FACT_CTES + f"""
, totals AS (
  SELECT service_date, CAST(count(*) AS INTEGER) AS total_claims,
         sum(CASE WHEN {_VALID} THEN claim_amount END) AS total_amount,
         count(CASE WHEN {_VALID} THEN 1 END) AS n_valid,
         CAST(count(CASE WHEN claim_status = 'approved' THEN 1 END) AS INTEGER) AS approved_claims,
         CAST(count(CASE WHEN claim_status = 'pending' THEN 1 END) AS INTEGER) AS pending_claims,
         CAST(count(DISTINCT member_id) AS INTEGER) AS unique_members,
         CAST(count(DISTINCT provider_id) AS INTEGER) AS unique_providers
  FROM fact WHERE service_date IS NOT NULL GROUP BY service_date),
  top_dx AS ({_top('diagnosis_code')}), top_px AS ({_top('procedure_code')})
SELECT t.service_date AS summary_date, total_claims, total_amount, total_amount / n_valid AS avg_claim_amount,
       approved_claims, pending_claims, unique_members, unique_providers,
       d.v AS top_diagnosis_code, p.v AS top_procedure_code, {AS_OF_TS} AS load_timestamp,
       CAST(year(t.service_date) AS INTEGER) AS summary_year, CAST(month(t.service_date) AS INTEGER) AS summary_month
FROM totals t LEFT JOIN top_dx d USING (service_date) LEFT JOIN top_px p USING (service_date)
"""


# ---------------------------------------------------------------- quality


_STAGED_NAMES = ((CLAIMS.table, CLAIMS), (MEMBERS.table, MEMBERS), (PROVIDERS.table, PROVIDERS))

CHECK_NOT_EMPTY_SQL = _STAGED_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_empty' AS check_name, 'rows' AS subject, "
    f"CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, count(*) > 0 AS passed FROM {t}"
    for t, _ in _STAGED_NAMES
)

_ORPHAN_MEMBER = "NOT EXISTS (SELECT 1 FROM stg_members m WHERE m.member_id = c.patient_id)"
_ORPHAN_PROVIDER = "NOT EXISTS (SELECT 1 FROM stg_providers p WHERE p.provider_id = c.provider_id)"

CHECK_FOREIGN_KEYS_SQL = _STAGED_CTES + f"""
SELECT 'stg_claims' AS table_name, 'foreign_key' AS check_name, 'patient_id' AS subject,
       CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed FROM stg_claims c WHERE {_ORPHAN_MEMBER}
UNION ALL
SELECT 'stg_claims', 'foreign_key', 'provider_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM stg_claims c WHERE {_ORPHAN_PROVIDER}
"""


def _missing(col: str, floating: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if floating else f"{col} IS NULL"


CHECK_REQUIRED_COLUMNS_SQL = _STAGED_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'required' AS check_name, '{c}' AS subject, "
    f"CAST(count_if({_missing(c, c == 'amount')}) AS BIGINT) AS violations, "
    f"count_if({_missing(c, c == 'amount')}) = 0 AS passed FROM {t}"
    for t, layout in _STAGED_NAMES for c in layout.required
)

_PROFILE_TABLES = (
    (CLAIMS.table, CLAIMS.staged_columns, ("amount",)),
    (MEMBERS.table, MEMBERS.staged_columns, ()),
    (PROVIDERS.table, PROVIDERS.staged_columns, ()),
    ("curated_claims_fact", FACT_COLUMNS, ("claim_amount",)),
    ("curated_dim_members", MEMBER_DIM_COLUMNS, ()),
    ("curated_dim_providers", PROVIDER_DIM_COLUMNS, ()),
)


def _pct(part: str, whole: str) -> str:
    return f"CAST(round(CAST({part} AS DECIMAL(38,6)) * 100 / nullif({whole}, 0), 2) AS DOUBLE)"


def _profile(table: str, columns, floating) -> str:
    key = columns[0]
    stats = (f"(SELECT count(*) AS n, count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS d "
             f"FROM {table})")
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, s.n AS record_count, "
            f"CAST({len(columns)} AS INTEGER) AS column_count, '{key}' AS key_column, "
            f"CAST(coalesce(s.d, 0) AS BIGINT) AS distinct_keys, CAST(s.n - coalesce(s.d, 0) AS BIGINT) AS duplicate_rows, "
            f"m.v AS missing_count, {_pct('m.v', 's.n')} AS missing_pct "
            f"FROM {stats} s, (SELECT CAST(count_if({_missing(c, c in floating)}) AS BIGINT) AS v FROM {table}) m"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _STAGED_CTES + f""",
curated_claims_fact AS ({_FACT_BODY}),
curated_dim_members AS ({_MEMBER_DIM_BODY}),
curated_dim_providers AS ({_PROVIDER_DIM_BODY})
""" + "\nUNION ALL\n".join(_profile(t, cols, fl) for t, cols, fl in _PROFILE_TABLES)

KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.feed}' AS table_name, '{f.key}' AS key_column, n AS record_count, d AS distinct_keys, "
    f"n - d AS duplicate_rows, n - r AS exact_duplicate_rows FROM "
    f"(SELECT count(*) AS n, count(DISTINCT {f.key}) + max(CASE WHEN {f.key} IS NULL THEN 1 ELSE 0 END) AS d "
    f"FROM {f.feed}), (SELECT count(*) AS r FROM (SELECT DISTINCT * FROM {f.feed}))"
    for f in FEEDS
)


def _feed_columns(f) -> list[tuple[str, bool]]:
    return [(c, True) for c in f.columns] + [("source_file", True), ("landed_at", False)]


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.feed}' AS table_name, '{c}' AS column_name, count(*) AS record_count, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS missing_count, "
    f"CAST({f'count(CASE WHEN regexp_full_match({c}, ' + chr(39) + chr(92) + 's*' + chr(39) + ') THEN 1 END)' if text else '0'} AS BIGINT) AS empty_count, "
    f"{_pct(f'count_if({c} IS NULL)', 'count(*)')} AS missing_pct FROM {f.feed}"
    for f in FEEDS for c, text in _feed_columns(f)
)

ORPHAN_ROWS_SQL = _STAGED_CTES + f"""
SELECT 'member' AS relationship, claim_id, patient_id, provider_id FROM stg_claims c WHERE {_ORPHAN_MEMBER}
UNION ALL
SELECT 'provider', claim_id, patient_id, provider_id FROM stg_claims c WHERE {_ORPHAN_PROVIDER}
"""

DISTINCT_ORPHAN_KEYS_SQL = _STAGED_CTES + f"""
SELECT 'member' AS relationship, patient_id AS orphan_key, count(*) AS orphan_rows
FROM stg_claims c WHERE {_ORPHAN_MEMBER} GROUP BY patient_id
UNION ALL
SELECT 'provider', provider_id, count(*) FROM stg_claims c WHERE {_ORPHAN_PROVIDER} GROUP BY provider_id
"""


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _outside(c: str, values) -> str:
    vals = ", ".join(f"'{v}'" for v in values)
    return f"({c} IS NULL OR {c} NOT IN ({vals}))"


def _rejects_sql(feed: str, rules) -> str:
    reasons = "concat_ws(',', " + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in rules) + ")"
    return f"SELECT * FROM (SELECT *, {reasons} AS reasons FROM {feed}) WHERE reasons <> ''"


_AMT = amount_sql("amount")

CLAIM_REJECTS_SQL = _rejects_sql("claim_feed", [
    ("missing_claim_id", _blank("claim_id")),
    ("missing_patient_id", _blank("patient_id")),
    ("missing_provider_id", _blank("provider_id")),
    ("bad_amount", f"(({_AMT}) IS NULL OR isnan({_AMT}))"),
    ("bad_service_date", f"({date_sql('service_date')}) IS NULL"),
    ("bad_status", _outside("claim_status", ("approved", "pending", "denied"))),
])

MEMBER_REJECTS_SQL = _rejects_sql("member_feed", [
    ("missing_first_name", _blank("first_name")),
    ("missing_last_name", _blank("last_name")),
    ("bad_date_of_birth", f"({date_sql('date_of_birth')}) IS NULL"),
    ("bad_enrollment_date", f"({date_sql('enrollment_date')}) IS NULL"),
    ("bad_gender", _outside("gender", ("M", "F"))),
    ("bad_plan_type", _outside("plan_type", ("PPO", "HMO", "EPO"))),
    ("bad_status", _outside("status", ("active", "inactive"))),
])

PROVIDER_REJECTS_SQL = _rejects_sql("provider_feed", [
    ("bad_npi", "(npi IS NULL OR NOT regexp_full_match(npi, '[0-9]{10}'))"),
    ("missing_provider_name", _blank("provider_name")),
    ("missing_specialty", _blank("specialty")),
    ("bad_network_status", _outside("network_status", ("in-network", "out-of-network"))),
    ("bad_credential_date", f"({date_sql('credential_date')}) IS NULL"),
])


def _domain(feed: str, col: str, bad: str) -> str:
    return (f"SELECT '{feed}' AS table_name, '{col}' AS column_name, count({col}) AS checked, "
            f"count(CASE WHEN {bad} THEN 1 END) AS violations, count(DISTINCT CASE WHEN {bad} THEN {col} END) AS distinct_bad "
            f"FROM {feed}")


DOMAIN_CHECKS_SQL = "\nUNION ALL\n".join([
    _domain("claim_feed", "claim_status", "claim_status NOT IN ('approved', 'pending', 'denied')"),
    _domain("member_feed", "gender", "gender NOT IN ('M', 'F')"),
    _domain("member_feed", "zip_code", "NOT regexp_full_match(zip_code, '[0-9]{5}')"),
    _domain("member_feed", "plan_type", "plan_type NOT IN ('PPO', 'HMO', 'EPO')"),
    _domain("member_feed", "status", "status NOT IN ('active', 'inactive')"),
    _domain("provider_feed", "npi", "NOT regexp_full_match(npi, '[0-9]{10}')"),
    _domain("provider_feed", "zip_code", "NOT regexp_full_match(zip_code, '[0-9]{5}')"),
    _domain("provider_feed", "network_status", "network_status NOT IN ('in-network', 'out-of-network')"),
])

# ---------------------------------------------------------------- monitoring

FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.feed}' AS table_name, max(landed_at) AS last_landed_at, count(*) AS record_count, "
    f"arg_max(source_file, (landed_at, source_file)) AS last_file FROM {f.feed}"
    for f in FEEDS
)

FEED_FILE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.feed}' AS table_name, a.source_file, a.n AS line_count, a.d AS distinct_keys, "
    f"a.n - r.r AS repeated_lines, a.lo AS first_landed_at, a.hi AS last_landed_at FROM "
    f"(SELECT source_file, count(*) AS n, count(DISTINCT {f.key}) + max(CASE WHEN {f.key} IS NULL THEN 1 ELSE 0 END) AS d, "
    f"min(landed_at) AS lo, max(landed_at) AS hi FROM {f.feed} GROUP BY source_file) a JOIN "
    f"(SELECT source_file, count(*) AS r FROM (SELECT DISTINCT * FROM {f.feed}) GROUP BY source_file) r USING (source_file)"
    for f in FEEDS
)

DAILY_VOLUME_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL})
SELECT service_date, count(*) AS claim_count FROM stg_claims GROUP BY service_date ORDER BY service_date ASC NULLS LAST
"""

DAILY_VOLUME_GAPS_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL}),
counts AS (SELECT service_date, count(*) AS n FROM stg_claims WHERE service_date IS NOT NULL GROUP BY service_date),
days AS (SELECT CAST(unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY)) AS DATE) AS service_date
         FROM counts)
SELECT d.service_date, CAST(coalesce(c.n, 0) AS BIGINT) AS claim_count
FROM days d LEFT JOIN counts c USING (service_date) ORDER BY d.service_date
"""

LOAD_WATERMARK_SQL = """
SELECT 'claims_etl' AS job_name, max(last_processed_date) AS last_processed_date
FROM etl_metadata WHERE job_name = 'claims_etl'
"""

# ---------------------------------------------------------------- analytics

_V = "(claim_amount IS NOT NULL AND NOT isnan(claim_amount))"


def _msum(expr: str = "claim_amount", cond: str = "TRUE") -> str:
    return f"sum(CASE WHEN {cond} AND {expr} IS NOT NULL AND NOT isnan({expr}) THEN {expr} END)"


def _mmean(expr: str = "claim_amount") -> str:
    return f"({_msum(expr)} / count(CASE WHEN {expr} IS NOT NULL AND NOT isnan({expr}) THEN 1 END))"


MONTHLY_PLAN_COSTS_SQL = _FACT_CTES + f"""
SELECT service_year, service_month, member_plan_type, count(*) AS claim_count,
       count(DISTINCT member_id) AS member_count, {_msum()} AS total_amount,
       {_msum(cond="claim_status = 'approved'")} AS approved_amount
FROM fact WHERE service_date IS NOT NULL GROUP BY ALL
"""

PROVIDER_MONTHLY_BILLING_SQL = _FACT_CTES + f"""
SELECT provider_id, service_year, service_month, count(*) AS claim_count, {_msum()} AS total_amount,
       {_mmean()} AS mean_amount, count(CASE WHEN claim_status = 'denied' THEN 1 END) AS denied_count
FROM fact WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
"""

PROVIDER_BILLING_OUTLIERS_SQL = _FACT_CTES + f"""
, rows AS (SELECT * FROM fact WHERE provider_id IS NOT NULL AND procedure_code IS NOT NULL AND {_V}),
pair AS (SELECT provider_id, procedure_code, count(*) AS claim_count, sum(claim_amount) / count(*) AS provider_mean
         FROM rows GROUP BY ALL),
proc AS (SELECT procedure_code, sum(claim_amount) / count(*) AS procedure_mean FROM rows GROUP BY ALL)
SELECT provider_id, procedure_code, claim_count, provider_mean, procedure_mean, provider_mean / procedure_mean AS ratio
FROM pair JOIN proc USING (procedure_code)
WHERE claim_count >= 20 AND procedure_mean > 0 AND provider_mean >= 2.0 * procedure_mean
"""

TOP_MEMBERS_BY_SPEND_SQL = _FACT_CTES + f"""
, m AS (SELECT member_id, sum(claim_amount) AS total_amount, count(*) AS claim_count FROM fact
        WHERE claim_status = 'approved' AND member_id IS NOT NULL AND {_V} GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, member_id ASC) AS INTEGER) AS rank,
       member_id, total_amount, claim_count
FROM m ORDER BY total_amount DESC, member_id ASC LIMIT 100
"""

TOP_PROCEDURES_BY_SPECIALTY_SQL = _FACT_CTES + """
, c AS (SELECT provider_specialty, procedure_code, count(*) AS claim_count FROM fact
        WHERE provider_specialty IS NOT NULL AND procedure_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY provider_specialty ORDER BY claim_count DESC, procedure_code)
      AS INTEGER) AS rank FROM c)
SELECT provider_specialty, rank, procedure_code, claim_count FROM r WHERE rank <= 5
"""

NETWORK_LEAKAGE_SQL = _FACT_CTES + f"""
, a AS (SELECT member_plan_type, service_year, sum(claim_amount) AS total_amount,
        coalesce(sum(CASE WHEN provider_network_status = 'out-of-network' THEN claim_amount END), 0) AS out_of_network_amount,
        coalesce(sum(CASE WHEN provider_network_status IS NULL THEN claim_amount END), 0) AS unknown_network_amount
        FROM fact WHERE service_date IS NOT NULL AND {_V} GROUP BY ALL)
SELECT *, out_of_network_amount / nullif(total_amount, 0) AS leakage_share FROM a
"""

DENIAL_RATES_SQL = _FACT_CTES + """
SELECT provider_id, count(*) AS claim_count, count(CASE WHEN claim_status = 'denied' THEN 1 END) AS denied_count,
       count(CASE WHEN claim_status IS NULL OR claim_status NOT IN ('approved', 'pending', 'denied') THEN 1 END) AS unknown_status_count,
       count(CASE WHEN claim_status = 'denied' THEN 1 END) / count(*) AS denial_rate
FROM fact WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) >= 50
"""

AGE_BAND_UTILIZATION_SQL = _FACT_CTES + f"""
SELECT CASE WHEN member_age_at_service IS NULL OR member_age_at_service < 0 THEN 'unknown'
            WHEN member_age_at_service <= 17 THEN '0-17' WHEN member_age_at_service <= 34 THEN '18-34'
            WHEN member_age_at_service <= 49 THEN '35-49' WHEN member_age_at_service <= 64 THEN '50-64'
            ELSE '65+' END AS age_band,
       member_plan_type, count(*) AS claim_count, count(DISTINCT member_id) AS member_count,
       {_msum()} AS total_amount, {_mmean()} AS mean_amount
FROM fact GROUP BY ALL
"""

MEMBER_MONTHLY_UTILIZATION_SQL = _FACT_CTES + f"""
SELECT member_id, service_year, service_month, count(*) AS claim_count, {_msum()} AS total_amount,
       count(DISTINCT provider_id) AS provider_count
FROM fact WHERE member_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
"""

PROVIDER_DAILY_VOLUME_SPIKES_SQL = _FACT_CTES + """
, d AS (SELECT provider_id, service_date, count(*) AS claim_count FROM fact
        WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL),
w AS (SELECT *, coalesce(sum(claim_count) OVER (PARTITION BY provider_id ORDER BY service_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS trailing_mean FROM d)
SELECT provider_id, service_date, claim_count, trailing_mean FROM w
WHERE claim_count >= 10 AND claim_count >= 3.0 * trailing_mean
"""

ELIGIBILITY_EXCEPTIONS_SQL = _STAGED_CTES + """
, j AS (SELECT c.claim_id, c.patient_id AS member_id, c.service_date, m.enrollment_date, m.status
        FROM stg_claims c JOIN stg_members m ON c.patient_id = m.member_id WHERE c.service_date IS NOT NULL)
SELECT *, 'before_enrollment' AS reason FROM j WHERE service_date < enrollment_date
UNION ALL
SELECT *, 'not_active' FROM j WHERE status IS NULL OR status <> 'active'
"""

_LATEST_AUDIT = """
SELECT claim_id, is_fraud FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY audited_on DESC, audit_id DESC) AS r
  FROM audit_findings WHERE is_fraud IS NOT NULL) WHERE r = 1
"""

AUDIT_OUTCOMES_BY_PROVIDER_SQL = _STAGED_CTES + f"""
, o AS ({_LATEST_AUDIT})
SELECT c.provider_id, count(*) AS audited_claims, count(CASE WHEN o.is_fraud = 1 THEN 1 END) AS fraud_claims,
       count(CASE WHEN o.is_fraud = 1 THEN 1 END) / count(*) AS fraud_rate
FROM o JOIN stg_claims c ON c.claim_id = o.claim_id WHERE c.provider_id IS NOT NULL GROUP BY c.provider_id
"""

CLAIM_RESUBMISSIONS_SQL = """
WITH k AS (SELECT * FROM claim_feed WHERE claim_id IS NOT NULL),
v AS (SELECT claim_id, count(*) AS versions FROM (SELECT DISTINCT claim_id, patient_id, provider_id, diagnosis_code,
        procedure_code, amount, service_date, claim_status FROM k) GROUP BY claim_id),
f AS (SELECT claim_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM k GROUP BY claim_id),
fs AS (SELECT claim_id, claim_status AS first_status FROM (SELECT claim_id, claim_status, row_number() OVER
        (PARTITION BY claim_id ORDER BY landed_at ASC, claim_status ASC NULLS LAST) AS r FROM k) WHERE r = 1),
ls AS (SELECT claim_id, claim_status AS last_status FROM (SELECT claim_id, claim_status, row_number() OVER
        (PARTITION BY claim_id ORDER BY landed_at DESC, claim_status ASC NULLS LAST) AS r FROM k) WHERE r = 1)
SELECT claim_id, versions, first_landed_at, last_landed_at, first_status, last_status
FROM v JOIN f USING (claim_id) JOIN fs USING (claim_id) JOIN ls USING (claim_id) WHERE versions >= 2
"""

LATE_CLAIMS_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL}),
f AS (SELECT claim_id, min(landed_at) AS first_landed_at FROM claim_feed WHERE claim_id IS NOT NULL GROUP BY claim_id)
SELECT * FROM (
  SELECT c.claim_id, c.provider_id, c.service_date, f.first_landed_at,
         CAST(date_diff('day', c.service_date, CAST(f.first_landed_at AS DATE)) AS INTEGER) AS lag_days
  FROM stg_claims c JOIN f USING (claim_id) WHERE c.service_date IS NOT NULL) WHERE lag_days > 365
"""

DUPLICATE_BILLING_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL})
SELECT patient_id, provider_id, procedure_code, service_date, count(*) AS claim_count,
       sum(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN amount END) AS total_amount,
       list_sort(list(claim_id)) AS claim_ids
FROM stg_claims WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
  AND procedure_code IS NOT NULL AND service_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

# ---------------------------------------------------------------- history

_MEMBER_ATTRS = ", ".join(_MEMBER_REST)
_MEMBER_TYPED = ", ".join(
    f"{date_sql(c)} AS {c}" if c in ("date_of_birth", "enrollment_date") else c for c in _MEMBER_REST
)
_MEMBER_ORDER = "landed_at, " + ", ".join(f"{c} DESC NULLS FIRST" for c in _MEMBER_REST + ["source_file"])

MEMBER_DIMENSION_HISTORY_SQL = f"""
WITH t AS (SELECT member_id, landed_at, row_number() OVER (PARTITION BY member_id ORDER BY {_MEMBER_ORDER}) AS rn,
                  {_MEMBER_TYPED} FROM member_feed),
m AS (SELECT *, CASE WHEN rn > 1 AND lag(({_MEMBER_ATTRS})) OVER w IS NOT DISTINCT FROM ({_MEMBER_ATTRS}) THEN 0 ELSE 1 END AS nv
      FROM t WINDOW w AS (PARTITION BY member_id ORDER BY rn)),
v AS (SELECT *, CAST(sum(nv) OVER (PARTITION BY member_id ORDER BY rn) AS INTEGER) AS version FROM m),
g AS (SELECT member_id, version, min(landed_at) AS valid_from, {', '.join(f'first({c} ORDER BY rn) AS {c}' for c in _MEMBER_REST)}
      FROM v GROUP BY member_id, version)
SELECT member_id, version, {_MEMBER_ATTRS}, valid_from,
       lead(valid_from) OVER (PARTITION BY member_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY member_id ORDER BY version) IS NULL AS is_current
FROM g
"""

_NETWORK_HISTORY = """
WITH t AS (SELECT provider_id, landed_at, network_status,
                  row_number() OVER (PARTITION BY provider_id ORDER BY landed_at, network_status ASC NULLS LAST) AS rn
           FROM provider_feed),
m AS (SELECT *, CASE WHEN lag(network_status) OVER w IS NOT DISTINCT FROM network_status AND rn > 1 THEN 0 ELSE 1 END AS nv
      FROM t WINDOW w AS (PARTITION BY provider_id ORDER BY rn)),
v AS (SELECT *, CAST(sum(nv) OVER (PARTITION BY provider_id ORDER BY rn) AS INTEGER) AS version FROM m),
g AS (SELECT provider_id, version, min(landed_at) AS valid_from, first(network_status ORDER BY rn) AS network_status
      FROM v GROUP BY provider_id, version)
SELECT provider_id, version, network_status, valid_from,
       lead(valid_from) OVER (PARTITION BY provider_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY provider_id ORDER BY version) IS NULL AS is_current
FROM g
"""

PROVIDER_NETWORK_HISTORY_SQL = _NETWORK_HISTORY

CLAIMS_FACT_POINT_IN_TIME_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL}),
mh AS ({MEMBER_DIMENSION_HISTORY_SQL}),
ph AS ({_NETWORK_HISTORY}),
c AS (SELECT claim_id, patient_id, provider_id, service_date, CAST(service_date + 1 AS TIMESTAMP) AS d FROM stg_claims)
SELECT c.claim_id, c.patient_id AS member_id, c.provider_id, c.service_date,
       (SELECT plan_type FROM mh WHERE mh.member_id = c.patient_id AND c.service_date IS NOT NULL
          AND ((mh.valid_from < c.d AND (mh.valid_to IS NULL OR mh.valid_to >= c.d)) OR (mh.version = 1 AND mh.valid_from >= c.d))) AS member_plan_type,
       (SELECT network_status FROM ph WHERE ph.provider_id = c.provider_id AND c.service_date IS NOT NULL
          AND ((ph.valid_from < c.d AND (ph.valid_to IS NULL OR ph.valid_to >= c.d)) OR (ph.version = 1 AND ph.valid_from >= c.d))) AS provider_network_status
FROM c
"""

# ---------------------------------------------------------------- loads

CLAIMS_STAGING_LOAD_SQL = STAGED_CLAIMS_SQL
MEMBERS_STAGING_LOAD_SQL = STAGED_MEMBERS_SQL
PROVIDERS_STAGING_LOAD_SQL = STAGED_PROVIDERS_SQL

STAGING_FRESHNESS_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL})
SELECT max(load_date) AS last_load, count(*) AS record_count FROM stg_claims
"""

CURATED_LOAD_SQL = _STAGED_CTES + "\nUNION ALL\n".join(
    "(" + q[len(_STAGED_CTES):] + ")" for q in (CHECK_NOT_EMPTY_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_REQUIRED_COLUMNS_SQL)
)

LOAD_REPORT_SQL = _FACT_CTES + """
, summary AS (SELECT DISTINCT service_date FROM fact WHERE service_date IS NOT NULL)
SELECT 'stg_claims' AS table_name, count(*) AS record_count FROM stg_claims
UNION ALL SELECT 'stg_members', count(*) FROM stg_members
UNION ALL SELECT 'stg_providers', count(*) FROM stg_providers
UNION ALL SELECT 'curated_claims_fact', count(*) FROM fact
UNION ALL SELECT 'curated_dim_members', count(*) FROM stg_members
UNION ALL SELECT 'curated_dim_providers', count(*) FROM stg_providers
UNION ALL SELECT 'curated_claims_summary', count(*) FROM summary
"""

PARTITION_LISTING_SQL = _FACT_CTES + "SELECT DISTINCT service_year, service_month FROM fact"

FACT_CLAIM_UPSERT_SQL = CLAIMS_FACT_SQL

FACT_MONTH_RELOAD_SQL = _FACT_CTES + "SELECT * FROM fact WHERE service_year = 2025 AND service_month = 6"

CLAIMS_INCREMENTAL_LOAD_SQL = staged_claims_sql(
    """(SELECT * FROM claim_feed WHERE CAST(landed_at AS DATE) <= DATE '2026-07-01' AND
        (CAST(landed_at AS DATE) > (SELECT max(last_processed_date) FROM etl_metadata WHERE job_name = 'claims_etl')
         OR (SELECT max(last_processed_date) FROM etl_metadata WHERE job_name = 'claims_etl') IS NULL))"""
)

# ---------------------------------------------------------------- streams (final state)

CLAIMS_STREAM_INGEST_SQL = STAGED_CLAIMS_SQL
MEMBER_STREAM_UPSERT_SQL = MEMBER_DIMENSION_SQL
CLAIM_STATUS_STREAM_SQL = f"""
WITH stg_claims AS ({STAGED_CLAIMS_SQL})
SELECT claim_status, count(*) AS claim_count FROM stg_claims GROUP BY claim_status
"""

SUMMARY_RECONCILIATION_SQL = _FACT_CTES + f"""
, f AS (SELECT service_date AS summary_date, count(*) AS fact_claims, {_msum()} AS fact_amount
        FROM fact WHERE service_date IS NOT NULL GROUP BY 1)
SELECT summary_date, fact_claims, fact_claims AS summary_claims, fact_amount, fact_amount AS summary_amount,
       TRUE AS matches
FROM f
"""

# ---------------------------------------------------------------- landed files

REJECTED_LANDED_FILES_SQL = """
WITH first AS (
  SELECT source_file,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\ufeff', '') AS header
  FROM landing_lines WHERE line_number = 1),
files AS (SELECT DISTINCT source_file FROM landing_lines)
SELECT CASE WHEN starts_with(f.source_file, 'claims_') THEN 'claims' ELSE 'members' END AS feed, f.source_file
FROM files f LEFT JOIN first h USING (source_file)
WHERE (starts_with(f.source_file, 'claims_') AND coalesce(h.header, '') <>
         'claim_id,patient_id,provider_id,diagnosis_code,procedure_code,amount,service_date,claim_status')
   OR (starts_with(f.source_file, 'members_') AND coalesce(h.header, '') <>
         'member_id,first_name,last_name,date_of_birth,gender,address,city,state,zip_code,phone,email,plan_type,enrollment_date,status')
"""

PENDING_CLAIMS_AGING_SQL = _FACT_CTES + f"""
SELECT provider_specialty,
       CASE WHEN days_to_process < 0 THEN 'future' WHEN days_to_process <= 30 THEN '0-30'
            WHEN days_to_process <= 60 THEN '31-60' WHEN days_to_process <= 90 THEN '61-90' ELSE '91+' END AS aging_band,
       count(*) AS claim_count, {_msum()} AS total_amount, min(service_date) AS oldest_service_date
FROM fact WHERE claim_status = 'pending' AND days_to_process IS NOT NULL GROUP BY ALL
"""
