"""Recover the seller's intended price when the standard cleaning rules parse it incorrectly."""

from pyspark.sql import DataFrame

from doorstep.functions import money
from doorstep.functions.areas import FLOOR_UNITS, LAND_UNITS, extract_number_before_unit
from doorstep.functions.numbers import (
    NUMBER_TOKEN_PATTERN,
    WHOLE_NUMBER_TOKEN_PATTERN,
    extract_first_number_token,
    is_positive,
    parse_number_token,
)
from doorstep.functions.sql import (
    assign,
    case_when,
    pushdown_barrier,
    double,
    exprs,
    quote,
)
from doorstep.functions.text import SPACE, matches, trim_whitespace
from doorstep.operators.cleaning import extract_prices
from doorstep.scaling.joins import lookup
from doorstep.scaling.staging import Sized, stage

# Lowercase patterns for currencies and scale words. A match may be adjacent to a digit, but not to a letter.
CURRENCY_SPELLINGS = {
    "USD": r"\$|usd|uye|[yу]\.?[eе]\.?|doll\p{L}*|долл\p{L}*",
    "UZS": r"uzs|sum|so['’‘ʻ`]?m|с[уў]м",
    "EUR": r"€|euro?|евро",
    "RUB": r"₽|rubl?|руб\p{L}*",
}
SCALE_WORDS = {
    1_000_000_000: r"mlrd|milliard|млрд|миллиард\p{L}*",
    1_000_000: r"mln|million|млн|миллион\p{L}*",
    # Match a bare "k" only at the end of a price or before its currency, since "3к квартира" means a three-room apartment.
    1_000: rf"ming|минг|тыс\p{{L}}*|[kк](?={SPACE}*+(?:{'|'.join(CURRENCY_SPELLINGS.values())}|$))",
}
SQUARE_METRE = rf"{FLOOR_UNITS}|[mм]²|kvadrat(?:{SPACE}*+metr)?|квадрат"

# Prefixes and suffixes of "square metre" that indicate a unit price, and words for rooms and floors.
PER_UNIT_PREFIXES = "/|за|per|har|ҳар"
PER_UNIT_SUFFIXES = "uchun|учун|narxi|нархи|i?ga|и?га"
ROOM_AND_FLOOR_WORDS = "xona|хона|комн|qavat|қават|этаж"

# Minimum fraction of a property type's stored listings in a magnitude bucket for prices there to be plausible.
MIN_SUPPORT = 0.01

_GROUPED_THOUSANDS = r"^[0-9]{1,3}([.,])[0-9]{3}(?:\1[0-9]{3})++\z"
_PER_SQUARE_METRE = (
    rf"(?:(?<![0-9][.,]?)1|{PER_UNIT_PREFIXES}|^){SPACE}*+(?:{SQUARE_METRE})"
    rf"|(?<![0-9]{SPACE}?)(?:{SQUARE_METRE}){SPACE}*+(?:{PER_UNIT_SUFFIXES})"
)
_OTHER_QUANTITY = (
    rf"(?<![0-9])[0-9]{{1,2}}[-{SPACE}х]*(?:{ROOM_AND_FLOOR_WORDS})"
    rf"|(?<![0-9])[0-9]{{1,4}}(?:[.,][0-9]++)?{SPACE}*+(?:{SQUARE_METRE}|{LAND_UNITS})(?!\p{{L}})"
)
_SCALE, _CURRENCY = (
    rf"(?:{'|'.join(words.values())})(?!\p{{L}})"
    for words in (SCALE_WORDS, CURRENCY_SPELLINGS)
)

# A term is a number with an optional scale word. A compound amount is a sequence of terms with any adjacent currency.
_AMOUNT_TERM = rf"{WHOLE_NUMBER_TOKEN_PATTERN}(?:{SPACE}*+{_SCALE})?"
_COMPOUND_AMOUNT = (
    rf"(?:(?<!\p{{L}}){_CURRENCY}{SPACE}*+)?{WHOLE_NUMBER_TOKEN_PATTERN}(?:{SPACE}*+{_SCALE}\.?(?:{SPACE}*+{NUMBER_TOKEN_PATTERN})?)*+"
    rf"(?:{SPACE}*+{_CURRENCY})?"
)
_NORMALIZED_PROPERTY_TYPE = f"lower({trim_whitespace('property_type')})"


def repair_prices(offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the cleaned price, most likely price and applied repairs for typed offers joined with their crawl settings.

    An offer has up to two amounts: its numeric price and its price label. Without an explicit currency, each
    could be USD or UZS. The first candidate whose magnitude is common among `listings` of the same property
    type is selected; if there is none, the first candidate is used and `plausible` is false.
    """
    cleaned = extract_prices(
        offers, money.format_price_label("price.value"), "price.currency"
    )
    cleaned = cleaned.withColumnsRenamed(
        {"amount": "cleaned_price", "currency": "cleaned_currency"}
    )
    with_magnitudes = lookup(
        assign(cleaned, kind=_NORMALIZED_PROPERTY_TYPE),
        _find_common_magnitudes(listings),
        ["kind"],
        ["crawl_id", "pos"],
    )
    with_candidates = assign(
        _parse_amounts(with_magnitudes),
        readings=_candidate_prices(_infer_exchange_rates(listings)),
    )

    is_plausible = (
        f"array_contains(usual_magnitudes, {_magnitude_bucket('reading.uzs')})"
    )
    selected = assign(
        with_candidates, usual=f"get(filter(readings, reading -> {is_plausible}), 0)"
    )
    selected = assign(selected, best="coalesce(usual, get(readings, 0))")
    # Discard an inferred currency unless market prices support it.
    selected = assign(
        selected, currency="if(best.guessed AND usual IS NULL, NULL, best.currency)"
    )
    repairs = """concat_ws(
        ',',
        if(best.amount <=> cleaned_price, NULL, best.repairs),
        CASE
            WHEN currency IS NULL OR currency = cleaned_currency THEN NULL
            WHEN best.guessed THEN 'currency_from_market'
            ELSE 'currency_spelling'
        END)"""
    return selected.selectExpr(
        "crawl_id",
        "pos",
        "offer_id",
        "cleaned_price",
        "cleaned_currency",
        "best.amount AS price",
        "currency",
        "if(currency IS NULL, NULL, best.uzs) AS price_uzs",
        f"{repairs} AS repairs",
        "usual IS NOT NULL AS plausible",
    )


def _parse_amounts(offers: DataFrame) -> DataFrame:
    """Add `amounts`, parsed from the numeric price and the price label, each with the repair rules applied to it."""
    lowercased = assign(
        offers,
        label=f"lower({money.extract_price_label('params')})",
        unit="lower(price.currency)",
    )
    masked_label = (
        f"regexp_replace(label, {quote(f'{_PER_SQUARE_METRE}|{_OTHER_QUANTITY}')}, ';')"
    )
    amount_matches = (
        f"regexp_extract_all({masked_label}, {quote(_COMPOUND_AMOUNT)}, 0) AS sums"
    )
    with_matches = lowercased.selectExpr(
        "*",
        pushdown_barrier(
            amount_matches, f"{matches('label', _PER_SQUARE_METRE)} AS per_m2"
        ),
    )
    # Prefer the first amount with a currency or scale word. Later amounts are often currency conversions of it.
    preferred_match = (
        f"get(filter(sums, sum -> {matches('sum', f'{_SCALE}|{_CURRENCY}')}), 0)"
    )
    with_phrase = assign(
        with_matches, phrase=f"coalesce({preferred_match}, get(sums, 0))"
    )
    terms = f"""transform(regexp_extract_all(phrase, {quote(_AMOUNT_TERM)}, 0),
        term -> struct({extract_first_number_token("term")} AS token, {_detect_scale("term")} AS scale))"""
    # Search each text separately so that a room count and the area after it are not parsed as one number.
    masked_text = f"regexp_replace(lower(text), {quote(_PER_SQUARE_METRE)}, ';')"
    areas = f"transform(concat(params.value, array(title)), text -> {extract_number_before_unit(masked_text, SQUARE_METRE)})"
    parsed = assign(
        with_phrase.selectExpr("*", pushdown_barrier(f"{terms} AS terms")),
        number=parse_number_token("get(terms, 0).token"),
        grouped=matches("get(terms, 0).token", _GROUPED_THOUSANDS),
        scale="get(terms, 0).scale",
        area=f"if(per_m2, get(array_compact({areas}), 0), '1')",
        label_currency=_detect_currency("if(size(sums) > 1, phrase, label)"),
        unit_currency=_detect_currency("unit"),
    )
    numeric_amount = f"""struct(
        abs(price.value) * {_detect_scale("unit")} AS amount,
        coalesce(unit_currency, if(per_m2, NULL, label_currency)) AS currency,
        array('number_as_given') AS repairs)"""
    label_amount = f"""struct(
        {_sum_terms("terms")} * {parse_number_token("area")} AS amount,
        coalesce(label_currency, unit_currency) AS currency,
        array(
            'from_label', if(grouped, 'separators', NULL), if(scale > 1, 'scale_word', NULL), if(per_m2, 'per_m2', NULL)
        ) AS repairs)"""
    # Ignore a numeric price that repeats the label's number without applying its scale word or "per m²".
    repeats_label = "price.value = number AND (per_m2 OR scale > 1)"
    return assign(
        parsed,
        amounts=f"array(if({repeats_label}, NULL, {numeric_amount}), {label_amount})",
    )


def _sum_terms(terms: str) -> str:
    """The sum of terms for as long as their scales descend: `1 mlrd 200 mln`, but not the range `450 mln 500 mln`."""
    has_separators = matches("term.token", _GROUPED_THOUSANDS)
    term_value = f"if({has_separators}, cast(translate(term.token, '.,', '') AS double), {parse_number_token('term.token')}) * term.scale"
    return f"""aggregate({terms}, struct(0D AS total, double('inf') AS below),
        (so_far, term) -> if(term.scale < so_far.below,
            struct(so_far.total + {term_value} AS total, cast(term.scale AS double) AS below),
            struct(so_far.total AS total, 0D AS below))).total"""


def _candidate_prices(exchange_rates: str) -> str:
    """Expand each positive entry of `amounts` into one candidate per possible currency, with its value in UZS."""
    rate = f"coalesce(if(currency = 'USD', usd_to_uzs_rate, NULL), {exchange_rates}[currency])"
    return f"""flatten(transform(
        filter(amounts, stated -> {is_positive("stated.amount")}),
        stated -> transform(
            if(stated.currency IS NULL, array('USD', 'UZS'), array(stated.currency)),
            currency -> struct(
                stated.amount AS amount,
                currency AS currency,
                stated.amount * {rate} AS uzs,
                stated.repairs AS repairs,
                stated.currency IS NULL AS guessed))))"""


def _has_word(text: str, pattern: str) -> str:
    return matches(text, rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})")


def _detect_currency(text: str) -> str:
    return case_when(
        {
            _has_word(text, pattern): quote(code)
            for code, pattern in CURRENCY_SPELLINGS.items()
        }
    )


def _detect_scale(text: str) -> str:
    return case_when(
        {
            _has_word(text, pattern): str(factor)
            for factor, pattern in SCALE_WORDS.items()
        },
        "1",
    )


def _magnitude_bucket(price_uzs: str) -> str:
    """Bucket a price on a log scale, with each bucket spanning a factor of about three."""
    return f"floor(2 * log10({price_uzs}))"


def _find_common_magnitudes(listings: DataFrame) -> Sized:
    """Return the magnitude buckets that meet `MIN_SUPPORT` for each property type, plus their adjacent buckets."""
    return stage(
        listings.filter("price_uzs_normalized > 0")
        .groupBy(
            *exprs(
                f"{_NORMALIZED_PROPERTY_TYPE} AS kind",
                f"{_magnitude_bucket('price_uzs_normalized')} AS magnitude",
            )
        )
        .count()
        .selectExpr("*", "count / sum(count) OVER (PARTITION BY kind) AS support")
        .filter(f"support >= {double(MIN_SUPPORT)}")
        .groupBy("kind")
        .agg(
            *exprs(
                "flatten(collect_list(sequence(magnitude - 1, magnitude + 1))) AS usual_magnitudes"
            )
        )
    )


def _infer_exchange_rates(listings: DataFrame) -> str:
    """Build a SQL map literal from currency to the approximate median UZS exchange rate of the stored listings."""
    rate = "cast(price_uzs_normalized AS double) / cast(price_original AS double)"
    median_exprs = (
        f"percentile_approx(if(currency_original = '{code}', {rate}, NULL), 0.5)"
        for code in CURRENCY_SPELLINGS
    )
    rates = dict(
        zip(
            CURRENCY_SPELLINGS,
            listings.filter("price_original > 0").selectExpr(*median_exprs).first(),
        ),
        UZS=1,
    )
    entries = (
        f"{quote(code)}, {double(value)}" for code, value in rates.items() if value
    )
    return f"map({', '.join(entries)})"
