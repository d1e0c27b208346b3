"""DuckDB SQL fragments that restate the scoring rules, for checking jobs.

The jobs' DuckDB statements (top-level constants in the plan modules)
are built from these fragments.  They run in DuckDB over views named after
the tables (``submission``, ``reporting_owner``, ``nonderiv_trans``) and
follow the same rules as the Spark jobs, written the way a SQL analyst would:
a row-level join, a GROUP BY and window ranks.
"""

from __future__ import annotations

from ownerlens.config import (
    DIRECTOR_KEYWORDS,
    ENTITY_KEYWORDS,
    GIFT_CODES,
    GRANT_AWARD_CODES,
    NUMBER_WHITESPACE,
    OFFICER_KEYWORDS,
    OPEN_MARKET_CODES,
    OPTION_EXERCISE_CODES,
    OTHER_KEYWORDS,
    STRIP_WHITESPACE,
    TEN_PERCENT_KEYWORDS,
    TIERS,
    BOTTOM_TIER,
    TRANSACTION_TYPES,
)


def lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def chars(s: str) -> str:
    """A SQL expression for a string of arbitrary characters."""
    return " || ".join(f"chr({ord(c)})" for c in s)


WHITESPACE = STRIP_WHITESPACE


def chars_class_item(c: str) -> str:
    """One character inside a regular-expression class, written by code point."""
    return f"\\x{{{ord(c):x}}}"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def title(x: str) -> str:
    """Title case: capitalise each run of cased letters, keep the rest."""
    runs = f"regexp_extract_all({x}, '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+')"
    word = (
        "CASE WHEN regexp_matches(w, '^[\\p{Lu}\\p{Ll}\\p{Lt}]') "
        "THEN upper(w[1]) || lower(w[2:]) ELSE w END"
    )
    return f"array_to_string(list_transform({runs}, lambda w: {word}), '')"


def display_name(x: str) -> str:
    return f"(CASE WHEN {missing(x)} THEN 'Nan' ELSE {title(x)} END)"


def display_ticker(x: str) -> str:
    return f"(CASE WHEN {missing(x)} THEN 'NAN' ELSE upper({x}) END)"


def strip(x: str) -> str:
    return f"trim({x}, {chars(STRIP_WHITESPACE)})"


def any_of(text: str, keywords) -> str:
    return "(" + " OR ".join(f"contains({text}, {lit(k)})" for k in keywords) + ")"


def owner_type(person: str) -> str:
    padded = f"(' ' || {strip(f'lower({person})')} || ' ')"
    return f"(CASE WHEN {any_of(padded, ENTITY_KEYWORDS)} THEN 'Entity' ELSE 'Individual' END)"


def role_score(rel: str, title_: str, txt: str) -> str:
    def part(c: str) -> str:
        return f"(CASE WHEN {missing(c)} THEN 'nan' ELSE lower({c}) END)"

    text = f"({part(rel)} || ' ' || {part(title_)} || ' ' || {part(txt)})"
    return (
        f"least((CASE WHEN {any_of(text, OFFICER_KEYWORDS)} THEN 30 ELSE 0 END)"
        f" + (CASE WHEN {any_of(text, DIRECTOR_KEYWORDS)} THEN 25 ELSE 0 END)"
        f" + (CASE WHEN {any_of(text, TEN_PERCENT_KEYWORDS)} THEN 25 ELSE 0 END)"
        f" + (CASE WHEN {any_of(text, OTHER_KEYWORDS)} THEN 10 ELSE 0 END), 40)::BIGINT"
    )


def number(x: str) -> str:
    t = f"trim({x}, {chars(NUMBER_WHITESPACE)})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
        f"THEN (CASE WHEN starts_with({t}, '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"
    )


def value(shares: str, price: str) -> str:
    v = f"({number(shares)} * {number(price)})"
    return f"(CASE WHEN {v} IS NOT NULL AND isfinite({v}) THEN {v} ELSE 0.0::DOUBLE END)"


def transaction_type(code: str) -> str:
    c = f"upper({strip(code)})"
    whens = " ".join(f"WHEN {c} = {lit(k)} THEN {lit(v)}" for k, v in TRANSACTION_TYPES)
    return f"(CASE {whens} ELSE 'Other' END)"


def bucket(code: str, v: str, codes) -> str:
    inlist = ", ".join(lit(c) for c in codes)
    return f"(CASE WHEN {code} IN ({inlist}) THEN {v} ELSE 0.0::DOUBLE END)"


def exact_sum(x: str) -> str:
    """Sum exact to six decimals, converted back with correct rounding."""
    return f"CAST(CAST(SUM(CAST({x} AS DECIMAL(28,6))) AS VARCHAR) AS DOUBLE)"


def tier(score: str) -> str:
    whens = " ".join(f"WHEN {score} >= {floor} THEN {lit(label)}" for floor, label in TIERS)
    return f"(CASE {whens} ELSE {lit(BOTTOM_TIER)} END)"


OPEN_MARKET = OPEN_MARKET_CODES
GRANT = GRANT_AWARD_CODES
OPTION = OPTION_EXERCISE_CODES
GIFT = GIFT_CODES

def quarter_of(filing_date: str) -> str:
    d = f"try_strptime({filing_date}, '%d-%b-%Y')"
    return f"(CAST(year({d}) AS VARCHAR) || 'Q' || CAST(quarter({d}) AS VARCHAR))"


def pct_in(m: str, part: str) -> str:
    over = f"PARTITION BY {part} " if part else ""
    by_value = f"PARTITION BY {part + ', ' if part else ''}{m}"
    return (
        f"((rank() OVER ({over}ORDER BY {m}) - 1 + (count(*) OVER ({by_value}) + 1) / 2.0)"
        f" / count(*) OVER ({over.strip()}) * 100.0)"
    )


def scores_cte(by_quarter: bool = False) -> str:
    """Owner rows with their filing's submission rows and transactions, all
    derived columns, then the rollup, ranks and scores.  ``by_quarter`` scores
    each filing quarter as its own population (owners need a submission)."""
    q = "quarter, " if by_quarter else ""
    sub = (
        f"(SELECT *, {quarter_of('filing_date')} AS quarter FROM submission "
        f"WHERE {quarter_of('filing_date')} IS NOT NULL)"
        if by_quarter
        else "submission"
    )
    join = "JOIN" if by_quarter else "LEFT JOIN"
    sq = "s.quarter, " if by_quarter else ""
    part = "quarter" if by_quarter else ""
    return f"""
joined AS (
  SELECT o.accession_number, {sq}
         {display_name('o.rptownername')} AS person_name,
         {display_name('s.issuername')} AS company_name,
         {display_ticker('s.issuertradingsymbol')} AS ticker,
         {role_score('o.rptowner_relationship', 'o.rptowner_title', 'o.rptowner_txt')} AS role_score,
         t.trans_code,
         {value('t.trans_shares', 't.trans_pricepershare')} AS transaction_value
  FROM reporting_owner o
  {join} {sub} s ON o.accession_number IS NOT DISTINCT FROM s.accession_number
  LEFT JOIN nonderiv_trans t ON o.accession_number IS NOT DISTINCT FROM t.accession_number
), enriched AS (
  SELECT *, {owner_type('person_name')} AS owner_type,
         {bucket('trans_code', 'transaction_value', OPEN_MARKET)} AS open_market_value,
         {bucket('trans_code', 'transaction_value', GRANT)} AS grant_award_value,
         {bucket('trans_code', 'transaction_value', OPTION)} AS option_exercise_value,
         {bucket('trans_code', 'transaction_value', GIFT)} AS gift_value
  FROM joined
), rollup AS (
  SELECT {q}person_name, owner_type, company_name, ticker,
         {exact_sum('transaction_value')} AS total_reported_transaction_value,
         max(transaction_value) AS max_transaction_value,
         {exact_sum('open_market_value')} AS open_market_transaction_value,
         {exact_sum('grant_award_value')} AS grant_award_value,
         {exact_sum('option_exercise_value')} AS option_exercise_value,
         {exact_sum('gift_value')} AS gift_value,
         count(CASE WHEN NOT {missing('trans_code')} THEN 1 END)::BIGINT AS transaction_count,
         count(DISTINCT accession_number)::BIGINT AS filing_count,
         max(role_score)::BIGINT AS role_score
  FROM enriched
  GROUP BY {q}person_name, owner_type, company_name, ticker
), ranked AS (
  SELECT *,
         {pct_in('total_reported_transaction_value', part)} AS reported_value_pct,
         {pct_in('open_market_transaction_value', part)} AS open_market_value_pct,
         {pct_in('max_transaction_value', part)} AS max_transaction_pct,
         {pct_in('filing_count', part)} AS activity_pct,
         {pct_in('role_score', part)} AS role_pct,
         (CASE WHEN owner_type = 'Entity' THEN -5 ELSE 0 END)::BIGINT AS owner_type_adjustment
  FROM rollup
), scored AS (
  SELECT *,
         round_even(least(greatest(
             0.35::DOUBLE * reported_value_pct + 0.25::DOUBLE * open_market_value_pct
           + 0.15::DOUBLE * max_transaction_pct + 0.10::DOUBLE * activity_pct
           + 0.15::DOUBLE * role_pct + owner_type_adjustment::DOUBLE, 0.0), 100.0) * 10.0, 0) / 10.0
           AS capacity_signal_score
  FROM ranked
), scores AS (
  SELECT {q}person_name, owner_type, company_name, ticker,
         total_reported_transaction_value, max_transaction_value,
         open_market_transaction_value, grant_award_value, option_exercise_value, gift_value,
         transaction_count, filing_count, role_score,
         reported_value_pct, open_market_value_pct, max_transaction_pct, activity_pct, role_pct,
         owner_type_adjustment, capacity_signal_score,
         {tier('capacity_signal_score')} AS capacity_tier,
         'Surfaced because of ' || coalesce(nullif(concat_ws(', ',
             CASE WHEN owner_type = 'Entity'
                  THEN 'reported owner appears to be an entity rather than an individual' END,
             CASE WHEN total_reported_transaction_value >= 1000000 THEN 'high total reported transaction value'
                  WHEN total_reported_transaction_value >= 100000 THEN 'meaningful reported transaction value' END,
             CASE WHEN max_transaction_value >= 500000 THEN 'large single reported transaction' END,
             CASE WHEN open_market_transaction_value >= 100000
                  THEN 'meaningful open-market purchase/sale activity' END,
             CASE WHEN role_score >= 30 THEN 'officer/director/major-owner relationship' END,
             CASE WHEN filing_count >= 3 THEN 'multiple SEC filings' END), ''),
           'appears in SEC insider data with limited visible transaction signal') || '.' AS why_surfaced
  FROM scored
)"""


SCORES_CTE = scores_cte()

SCORE_COLUMNS_SQL = (
    "person_name, owner_type, company_name, ticker, total_reported_transaction_value, "
    "max_transaction_value, open_market_transaction_value, grant_award_value, "
    "option_exercise_value, gift_value, transaction_count, filing_count, role_score, "
    "reported_value_pct, open_market_value_pct, max_transaction_pct, activity_pct, role_pct, "
    "owner_type_adjustment, capacity_signal_score, capacity_tier, why_surfaced"
)

DISPLAY_COLUMNS_SQL = (
    "person_name, owner_type, company_name, ticker, capacity_signal_score, capacity_tier, "
    "total_reported_transaction_value, open_market_transaction_value, max_transaction_value, "
    "filing_count, role_score, why_surfaced"
)

DEFAULT_SCREEN_CTE = """
default_screen AS (
  SELECT * FROM scores
  WHERE (owner_type = 'Individual' OR NOT EXISTS (SELECT 1 FROM scores WHERE owner_type = 'Individual'))
    AND capacity_tier IS NOT NULL AND capacity_signal_score >= 50
)"""


def with_scores(select: str, *more_ctes: str, by_quarter: bool = False) -> str:
    """A statement over the scores CTE (and optional further CTEs)."""
    ctes = ",".join([scores_cte(by_quarter), *more_ctes])
    return f"WITH {ctes}\n{select}"
