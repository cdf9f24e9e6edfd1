"""Log template mining: discover message types and their variable fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.messages import extract_or_null, mask_numbers
from starload.operators.groups import with_group_totals
from starload.plans.transform import events
from starload.session import checkpoint

WILDCARD = "<*>"
MULTILINE_PLACEHOLDER = "<lines>"

# Any block of three or more indented lines, such as a stack trace, is a single field.
_INDENTED_BLOCK = r"(?:\n[ \t][^\n]*+){3,}+"

_DELIMITERS = r'\s,()"='
_WORD = rf"[^{_DELIMITERS}]"
_PHRASE = r'[^,()"=:\r\n]'
# A label such as "opt82:" is literal text even though it contains a digit.
_WORD_WITH_DIGIT = (
    rf"(?<!{_WORD})(?![A-Za-z]\w*+:(?!{_WORD}))[^{_DELIMITERS}0-9]*+[0-9]{_WORD}*+"
)
# The text between a label and a comma or closing parenthesis is one token, even if it has several words.
_TOKEN = rf"(?<=\w: ){_PHRASE}++(?=[,)])|{_WORD}++|[{_DELIMITERS}]++"


def extract_templates(records: DataFrame) -> DataFrame:
    """Mask every word containing a digit, then count events and distinct hosts per template."""
    masked = events(
        records, mask_numbers(mask=WILDCARD).alias("template"), "host", "create_time"
    )
    return masked.groupBy("template").agg(
        F.count("*").alias("events"),
        F.count_distinct(F.nullif("host", F.lit(""))).alias("hosts"),
        F.min("create_time").alias("first_seen"),
        F.max("create_time").alias("last_seen"),
    )


def learn_patterns(records: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per learned template, with a regular expression that captures its fields.

    Words containing digits and blocks of indented lines are masked first. Templates are then
    merged until convergence: a token becomes a wildcard if at least ``min_variants`` templates
    differ only at its position, or if an otherwise identical template has a wildcard there.
    ``fields`` names each capture group in ``pattern`` after the preceding word.
    """
    collapsed = F.regexp_replace(
        "message", _INDENTED_BLOCK, f"\n{MULTILINE_PLACEHOLDER}\n"
    )
    masked = F.regexp_replace(collapsed, _WORD_WITH_DIGIT, WILDCARD).alias("template")
    templates = (
        events(records, masked)
        .groupBy("template")
        .agg(F.count("*").alias("events"), F.lit(1).alias("variants"))
    )
    templates = checkpoint(templates)
    while not (
        variable_positions := checkpoint(
            _find_variable_positions(templates, min_variants)
        )
    ).isEmpty():
        masked_tokens = F.transform(
            _tokenize_template(),
            lambda token, pos: F.when(
                F.array_contains("places", pos), WILDCARD
            ).otherwise(token),
        )
        templates = checkpoint(
            templates.join(
                variable_positions,
                F.xxhash64("template") == F.col("template_id"),
                "left",
            )
            .groupBy(F.array_join(masked_tokens, "").alias("template"))
            .agg(F.sum("events").alias("events"), F.sum("variants").alias("variants"))
        )
    return templates.select(
        "template",
        _build_regex().alias("pattern"),
        _field_names().alias("fields"),
        "events",
        "variants",
    )


def _tokenize_template() -> Column:
    return F.regexp_extract_all("template", F.lit(_TOKEN), 0)


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the token positions (``places``) that should become wildcards, per ``template_id``.

    Templates that differ at only one position share the same hash of their remaining tokens,
    so grouping by that hash avoids pairwise comparisons.
    """
    token_hashes = F.transform("tokens", lambda token, pos: F.xxhash64(pos, token))
    combined_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = (
        templates.select(
            F.xxhash64("template").alias("template_id"),
            _tokenize_template().alias("tokens"),
        )
        .select("template_id", combined_hash.alias("whole"), "tokens")
        .select("template_id", "whole", F.posexplode("tokens").alias("place", "token"))
        .where(F.col("token").rlike(_WORD) & (F.col("token") != MULTILINE_PLACEHOLDER))
        .select(
            "template_id",
            "place",
            F.col("whole").bitwiseXOR(F.xxhash64("place", "token")).alias("context"),
            (F.col("token") == WILDCARD).alias("is_variable"),
        )
    )
    should_mask = (F.count("*") >= min_variants) | F.max("is_variable")
    flagged_tokens = with_group_totals(
        tokens, ["context", "place"], {"varies": should_mask}, spread_by=["template_id"]
    )
    new_wildcards = flagged_tokens.where(F.col("varies") & ~F.col("is_variable"))
    return new_wildcards.groupBy("template_id").agg(
        F.collect_list("place").alias("places")
    )


def _build_regex() -> Column:
    escaped = F.regexp_replace("template", r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    with_phrase_groups = F.regexp_replace(
        escaped, r"(?<=\w: )<\\\*>(?=,|\\\))", r'([^,()"=\\r\\n]+)'
    )
    with_word_groups = F.replace(
        with_phrase_groups, F.lit(r"<\*>"), F.lit(f"({_WORD}+)")
    )
    return F.concat(
        F.lit("^"),
        F.replace(
            with_word_groups,
            F.lit(f"\n{MULTILINE_PLACEHOLDER}\n"),
            F.lit(f"({_INDENTED_BLOCK})"),
        ),
        F.lit("$"),
    )


def _field_names() -> Column:
    def build_field_name(preceding_text: Column, index: Column) -> Column:
        last_word = F.lower(extract_or_null(r"\b(\w++)\W*+\z", preceding_text))
        return F.concat_ws("_", last_word, (index + 1).cast("string"))

    literal_parts = F.split("template", rf"<\*>|\n{MULTILINE_PLACEHOLDER}\n")
    return F.array_join(
        F.transform(
            F.slice(literal_parts, 1, F.size(literal_parts) - 1), build_field_name
        ),
        ",",
    )
