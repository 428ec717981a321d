"""Line-level quality filtering: drop bad lines, then reject documents that lose too much text.

Rules apply to individual lines so that a menu can be removed without discarding the article below
it. A document is rejected if the rules remove too much of its text, or if the original is too short
or too repetitive. All logic uses per-row column expressions, so there is no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablework.functions.binding import let
from tablework.llm.documents import WHITE_SPACE, with_struct_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_FRACTION = 0.4
WRAP_WIDTHS = (40, 100)

SYMBOLS = "#*$%&|<>"
# Characters that separate entries in menus and breadcrumbs.
MENU_SEPARATORS = "|>›·•"
# Full labels of common buttons and links, in English, German, French and Spanish.
MENU_ENTRIES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
    "anmelden",
    "menü",
    "nach oben",
    "startseite",
    "suche",
    "weiterlesen",
    "accueil",
    "haut de page",
    "lire la suite",
    "rechercher",
    "se connecter",
    "buscar",
    "iniciar sesión",
    "inicio",
    "leer más",
    "menú",
    "volver arriba",
)
# Phrases from legal, cookie, script and subscription notices and filler text, in those languages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "conditions d'utilisation",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "política de privacidad",
    "términos de uso",
    "todos los derechos reservados",
    "utiliza cookies",
)

LineRule = Callable[[Column], Column]
"""Predicate that is true when a line fails the rule. The input line is trimmed and non-blank."""

_REPEAT_WINDOW = 3
_SENTENCE_END_PATTERN = r"""[.!?…:;。！？।؟]["'”’»)\]]*+\z"""
_POSITION_BITS = 32


def build_line_rules(
    fragment_bytes: int = 80,
    bytes_per_symbol: int = 12,
    bytes_per_entry: int = 30,
    notice_bytes: int = 300,
    menu_entries: Sequence[str] = MENU_ENTRIES,
    phrases: Sequence[str] = BOILERPLATE_PHRASES,
) -> Mapping[str, LineRule]:
    """Build the three line rules, in evaluation order.

    ``navigation`` rejects lines that match one of the ``menu_entries`` or have more than one
    separator per ``bytes_per_entry``. ``boilerplate`` rejects lines under ``notice_bytes`` that
    contain one of the ``phrases``; longer lines are treated as prose that mentions the phrase.
    ``punctuation`` rejects lines under ``fragment_bytes`` without terminal punctuation, and lines
    with more than one symbol or exclamation mark per ``bytes_per_symbol``, not counting the first.
    """

    def is_navigation(line: Column) -> Column:
        num_bytes = octet_length(line)
        normalised = F.lower(rtrim(line, lit(".:…")))
        is_menu_entry = (num_bytes < bytes_per_entry) & normalised.isin(*menu_entries)
        return is_menu_entry | (
            bytes_per_entry * _count_matching_chars(MENU_SEPARATORS, line) > num_bytes
        )

    def is_boilerplate(line: Column) -> Column:
        phrase_array = lit(list(phrases)).cast("array<string>")
        has_phrase = let(
            F.lower(line),
            lambda lower: exists(phrase_array, lambda phrase: lower.contains(phrase)),
        )
        return (octet_length(line) < notice_bytes) & has_phrase

    def has_bad_punctuation(line: Column) -> Column:
        num_bytes = octet_length(line)
        is_fragment = (num_bytes < fragment_bytes) & ~line.rlike(_SENTENCE_END_PATTERN)
        return is_fragment | (
            bytes_per_symbol * (_count_matching_chars(f"{SYMBOLS}!", line) - 1)
            > num_bytes
        )

    return {
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
        "punctuation": has_bad_punctuation,
    }


LINE_RULES = build_line_rules()


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = MAX_REMOVED_FRACTION,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    wrap_widths: tuple[int, int] = WRAP_WIDTHS,
) -> DataFrame:
    """Add quality metrics, cleaned text and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. The metrics computed on the
    original text are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines equal to an earlier line) and ``n_repeat_words`` (words in a
    repeated trigram). ``base_failed`` flags documents with too few words or too many repeated ones.

    ``kept_text`` excludes lines that fail a rule, and ``n_<rule>_lines`` counts each of them under
    the first rule it fails. ``lost_share`` is their fraction of the code points in all lines. A
    document is kept unless ``base_failed`` is true or ``lost_share`` exceeds ``max_lost_share``.

    Hard-wrapped prose is not treated as fragments. If a line breaks mid-sentence because the next
    word would exceed a margin within ``wrap_widths``, the lines on either side of the break are
    each evaluated joined to the other.

    Null and empty texts have zero counts and are rejected; null text stays null. Blank lines pass.
    Each row is evaluated independently and without truncation; see :mod:`tablework.llm.documents`
    for how other columns are handled. Empty input produces empty output.
    """
    text = coalesce("text", lit(""))

    def compute_metrics(words: Column, lines: Column) -> Column:
        non_blank_lines = F.filter(lines["text"], lambda line: _trim_line(line) != "")
        counts = {
            "n_words": size(words),
            "word_chars": _count_code_points(words),
            "n_symbols": _count_matching_chars(SYMBOLS, text),
            "n_dup_lines": let(
                non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
            ),
            "n_repeat_words": _count_repeated_words(words),
            **{
                f"n_{name}_lines": size(lines)
                - size(array_remove(lines["failure"], name))
                for name in rules
            },
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            _compute_removed_fraction(lines).alias("lost_share"),
            _build_kept_text(lines).alias("kept_text"),
        )

    evaluated_lines = _evaluate_line_rules(text, rules, wrap_widths)
    metrics = let(
        _split_words(text),
        lambda words: let(evaluated_lines, lambda lines: compute_metrics(words, lines)),
    )
    base_failed = expr(
        f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeated_percent:d} * n_words"
    )
    is_kept = ~base_failed & (col("lost_share") <= max_lost_share)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def keep_good_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = MAX_REMOVED_FRACTION,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    wrap_widths: tuple[int, int] = WRAP_WIDTHS,
) -> DataFrame:
    """Return exactly the rows that :func:`apply_quality_rules` keeps, adding only ``kept_text``.

    No metrics are reported, so the checks run cheapest first and short-circuit. Repeated words are
    counted exactly only when their upper bound exceeds the limit. Null and empty texts are dropped,
    long texts are evaluated in full, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))

    def passes_base_checks(words: Column) -> Column:
        def is_within_limit(num_repeated: Column) -> Column:
            num_words = size(words).cast("bigint")
            return 100 * num_repeated.cast("bigint") <= max_repeated_percent * num_words

        has_few_repeats = is_within_limit(
            _repeated_words_upper_bound(words)
        ) | is_within_limit(_count_repeated_words(words))
        return (size(words) >= min_words) & has_few_repeats

    def build_text_if_kept(lines: Column) -> Column:
        is_kept = (_compute_removed_fraction(lines) <= max_lost_share) & let(
            _split_words(text), passes_base_checks
        )
        return when(is_kept, array(_build_kept_text(lines)))

    kept_text = let(_evaluate_line_rules(text, rules, wrap_widths), build_text_if_kept)
    return docs.withColumn("kept_text", explode(kept_text))


def _evaluate_line_rules(
    text: Column, rules: Mapping[str, LineRule], wrap_widths: tuple[int, int]
) -> Column:
    """Return a struct per line with its ``text`` and the first rule it fails as ``failure``."""

    def find_first_failure(line: Column) -> Column:
        failures = (when(rule(line), name) for name, rule in rules.items())
        return when(line != "", coalesce(*failures, lit(None).cast("string")))

    def evaluate_line(line: Column, unwrapped: Column) -> Column:
        return struct(
            line.alias("text"), find_first_failure(unwrapped).alias("failure")
        )

    all_lines = split(text, "\n")
    return let(
        all_lines,
        lambda lines: zip_with(lines, _unwrap_lines(lines, wrap_widths), evaluate_line),
    )


def _compute_removed_fraction(lines: Column) -> Column:
    failed = F.filter(lines, lambda line: line["failure"].isNotNull())["text"]
    return _count_code_points(failed) / greatest(
        _count_code_points(lines["text"]), lit(1)
    )


def _build_kept_text(lines: Column) -> Column:
    passed = F.filter(lines, lambda line: line["failure"].isNull())["text"]
    return when(isnotnull("text"), array_join(passed, "\n"))


def _unwrap_lines(lines: Column, wrap_widths: tuple[int, int]) -> Column:
    """Trim each line and join it to any adjacent line separated from it only by a hard wrap."""
    min_width, max_width = wrap_widths

    def unwrap(trimmed: Column) -> Column:
        def is_wrapped(line: Column, index: Column) -> Column:
            prev_line = get(trimmed, index - 1)
            next_line = get(trimmed, index + 1)
            width_with_next_word = (
                length(line) + 1 + length(substring_index(next_line, " ", 1))
            )
            prev_width = when(length(prev_line) <= max_width, length(prev_line))
            would_overflow = width_with_next_word > greatest(
                prev_width, length(next_line), lit(min_width)
            )
            is_candidate = length(line).between(1, max_width) & (next_line != "")
            return is_candidate & would_overflow & ~line.rlike(_SENTENCE_END_PATTERN)

        def join_wrapped_lines(wrap_flags: Column) -> Column:
            def join_neighbours(line: Column, index: Column) -> Column:
                prev_line = when(get(wrap_flags, index - 1), get(trimmed, index - 1))
                return concat_ws(
                    " ",
                    prev_line,
                    line,
                    when(wrap_flags[index], get(trimmed, index + 1)),
                )

            return transform(trimmed, join_neighbours)

        return let(transform(trimmed, is_wrapped), join_wrapped_lines)

    return let(transform(lines, _trim_line), unwrap)


def _repeated_words_upper_bound(words: Column) -> Column:
    """Compute an upper bound on :func:`_count_repeated_words` without sorting.

    Each duplicate window contributes at most its own words and those of the earlier occurrence.
    Hash collisions can only increase the bound.
    """

    def hash_window(word: Column, position: Column) -> Column:
        return xxhash64(
            word,
            *(get(words, position + offset) for offset in range(1, _REPEAT_WINDOW)),
        )

    num_duplicates = size(words) - size(array_distinct(transform(words, hash_window)))
    return 2 * _REPEAT_WINDOW * num_duplicates.cast("bigint")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any trigram that occurs more than once.

    Each window is packed into one integer, with its hash in the high bits and its position in the
    low bits. Sorting these is cheap and leaves few candidates, which are then sorted and compared
    by their exact words.
    """

    def get_window(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_REPEAT_WINDOW)]

    def encode_window(position: Column) -> Column:
        return shiftleft(xxhash64(*get_window(position)), _POSITION_BITS) + position

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(position)).alias("words"), position.alias("at")
        )

    def get_covered_positions(position: Column) -> Column:
        return array(*(position + offset for offset in range(_REPEAT_WINDOW)))

    window_keys = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW), encode_window
    )
    candidates = _find_prefix_duplicates(
        window_keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    duplicates = _find_prefix_duplicates(
        transform(candidates, decode_window), lambda window: window["words"]
    )
    count = size(
        array_distinct(flatten(transform(duplicates["at"], get_covered_positions)))
    )
    return when(size(words) >= _REPEAT_WINDOW, count).otherwise(0)


def _find_prefix_duplicates(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix. ``get_prefix`` must return their leading sort key."""

    def filter_duplicates(sorted_values: Column, prefixes: Column) -> Column:
        def has_equal_neighbour(_: Column, index: Column) -> Column:
            prev_prefix, prefix, next_prefix = (
                get(prefixes, index + offset) for offset in (-1, 0, 1)
            )
            return (prefix == prev_prefix) | (prefix == next_prefix)

        return F.filter(sorted_values, has_equal_neighbour)

    return let(
        sort_array(values),
        lambda sorted_values: let(
            transform(sorted_values, get_prefix),
            lambda p: filter_duplicates(sorted_values, p),
        ),
    )


def _split_words(text: Column) -> Column:
    for space in WHITE_SPACE.strip(" "):
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _count_matching_chars(characters: str, text: Column) -> Column:
    return regexp_count(text, lit(rf"[\Q{characters}\E]")).cast("bigint")


def _count_code_points(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))
