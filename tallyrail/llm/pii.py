"""PII detection and masking with validated regex patterns and a tagger for the cases they miss."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, inline, xxhash64

from tallyrail.llm.frames import WorkingTables, annotate, whole_text
from tallyrail.llm.tagger import Tagger, encode_symbols
from tallyrail.operators.frames import collect_distinct_if_small

Span = tuple[str, int, int]

# Minimum characters per training window, and number of windows per batch.
TRAINING_WINDOW = 64
TRAINING_BATCH = 48

# Maximum number of PII kinds the tagger learns, and the length labelled spans are truncated to.
MAX_KINDS = 32
MAX_EXAMPLE_LENGTH = 256

# Maximum characters of unlabelled context kept on each side of a labelled span.
CONTEXT_CHARS = 16

_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

# Formats for augmenting labelled values: "#" takes the next digit, "*" all remaining digits.
_PII_FORMATS = {
    "card": ["#### #### #### *", "####-####-####-*", "####.####.####.*"],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### *",
        "+*",
        "+#-###-*",
    ],
}

# Non-PII numbers and codes used as negative examples: "#" is a digit, "x" a hex digit.
_NON_PII_FORMATS = [
    *("#" * length for length in range(1, 11)),
    *("x" * length for length in (8, 16, 32, 40)),
    *[
        "#.#",
        "#.##",
        "###.##",
        "#.#.#",
        "#.##.#",
        "##.##.####",
        "#,###",
        "#,###,###",
        "##%",
        "$##",
    ],
    *[
        "####-##-##",
        "##/##/####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
        "+#",
        "+##.#",
        "-##",
    ],
    *["## ## ##", "#### ####", "@name", "www.example.com", "file.##.txt", "a @ b"],
]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _normalise_digits(value: str) -> str:
    """Replace digits with zeros, which pass every value check. The tagger ignores digit values."""
    return re.sub("[0-9]", "0", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        divmod(int(digit) << i % 2, 10) for i, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(map(sum, luhn_terms)) % 10 == 0


@dataclass(frozen=True)
class _Pattern:
    """A PII regex (``expression``) with a prefilter regex (``sign``) and validator (``check``)."""

    sign: str
    expression: str
    check: Callable[[str], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.expression, text)
        return [match.span() for match in matches if self.check(match[0])]

    def is_match(self, value: str) -> bool:
        return self.find(value) == [(0, len(value))]

    def has_wrong_digits(self, value: str) -> bool:
        return self.check(_normalise_digits(value)) and not self.check(value)


# To keep matching linear on long runs, the email domain is optional and validated afterwards, and
# an IP address can only start at the beginning of a number. Neither affects the results.
PATTERNS = {
    "email": _Pattern(
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda value: "@" in value,
    ),
    "ip": _Pattern(r"\.[0-9]", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip_address),
    "card": _Pattern("[0-9]", r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": _Pattern(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


@dataclass(frozen=True)
class SpanModel:
    """A trained tagger and the PII kinds it predicts. Returns no spans if ``kinds`` is empty."""

    kinds: list[str]
    tagger: Tagger | None
    spelled: bool = False

    def __call__(self, texts: list[str]) -> list[list[Span]]:
        spans = [[] for _ in texts]
        predictions = self.tagger.find_spans(texts, self.spelled) if self.kinds else ()
        for row, kind_index, start, end in predictions:
            spans[row].append((self.kinds[kind_index], start, end))
        return spans


def train_span_model(
    documents: DataFrame,
    labels: str | None = None,
    *,
    examples_per_kind: int = 1_000,
    steps: int = 400,
    spelled: bool = False,
) -> SpanModel:
    """Train the tagger on each ``text`` and its labelled (kind, start, end) character spans.

    ``labels`` names a column of manually annotated spans. If omitted, pattern matches are used.

    Up to ``examples_per_kind`` spans of each kind are sampled by hash from all rows. The same limit
    applies to unlabelled snippets with digits, and to those without. Training windows are built
    from these samples: values appear in their original context, in alternative formats and among
    non-PII numbers. This teaches the tagger formats the patterns reject, such as local phone
    numbers, and how to separate adjacent numbers. By default all letters map to one symbol, so few
    examples are needed. With ``spelled`` it can also learn from words and capitalisation, which is
    required to detect names.

    Spans that contain a null or are out of bounds are ignored, and duplicate rows count once. If
    there are no spans, the returned model detects nothing.
    """
    examples = _sample_examples(documents, labels, examples_per_kind)
    unlabelled_texts = [row.value for row in examples.pop(None, [])]
    kinds = sorted(examples)
    if not kinds:
        return SpanModel([], None)
    # Drop negatives that fail a pattern only on digit values, since their format is still valid.
    format_matches = _find_pattern_spans(
        pa.array(map(_normalise_digits, unlabelled_texts), pa.string())
    )
    negatives = [
        text for text, spans in zip(unlabelled_texts, format_matches) if not spans
    ] or [" "]
    generator = _TrainingWindowGenerator(
        [examples[kind] for kind in kinds], negatives, spelled, Random(0)
    )
    return SpanModel(kinds, Tagger.train(generator.batch, len(kinds), steps), spelled)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pattern_spans``, ``spans`` and ``masked_text`` to documents, without a shuffle.

    ``pattern_spans`` holds the leftmost matches of each pattern that pass validation: emails, IPv4
    addresses, card numbers with a valid Luhn checksum, and phone numbers with a country code.
    ``spans`` also includes the model's predictions, except those already covered by a pattern match
    or whose digits fail validation. Spans are (kind, start, end) with end-exclusive character
    offsets, ordered by kind and then start. ``masked_text`` replaces each span with a placeholder
    such as ``[EMAIL]``. Overlapping spans merge into one placeholder with the first span's kind.

    Null and empty texts have no spans and are returned unchanged. Long texts are not truncated. All
    rows are preserved, including duplicates, and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """
    schema = f"pattern_spans {_SPANS}, spans {_SPANS}, masked_text string"
    annotated_df = annotate(documents, schema, lambda: partial(_detect_and_mask, model))
    return annotated_df.withColumn(
        "masked_text", coalesce("masked_text", col("text").cast("string"))
    )


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.sign)
        ).to_pylist():
            spans[row] += [(kind, *span) for span in pattern.find(texts[row].as_py())]
    return spans


def _detect_and_mask(model: SpanModel, texts: pa.Array) -> dict:
    strings = texts.to_pylist()
    pattern_matches = _find_pattern_spans(texts)
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERNS, *model.kinds]))
    }
    spans, masked_texts = [], []
    for text, pattern_spans, model_spans in zip(
        strings, pattern_matches, model(strings)
    ):
        additional_spans = (
            _select_additional_spans(text, pattern_spans, model_spans)
            if model_spans
            else []
        )
        spans.append(
            sorted(
                pattern_spans + additional_spans,
                key=lambda span: (kind_order[span[0]], *span[1:]),
            )
        )
        masked_texts.append(_mask(text, spans[-1]) if spans[-1] else None)
    return {
        "pattern_spans": pattern_matches,
        "spans": spans,
        "masked_text": masked_texts,
    }


def _select_additional_spans(
    text: str, pattern_spans: list[Span], model_spans: list[Span]
) -> list[Span]:
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    return [
        (kind, start, end)
        for span in model_spans
        for kind, start, end in _split_span(text, *span)
        if 0 in covered[start:end]
        and not (kind in PATTERNS and PATTERNS[kind].has_wrong_digits(text[start:end]))
    ]


def _split_span(text: str, kind: str, start: int, end: int) -> list[Span]:
    """Split a predicted span on whitespace if every word fully matches the pattern for its kind."""
    words = list(re.compile(r"\S+").finditer(text, start, end))
    if (
        len(words) > 1
        and kind in PATTERNS
        and all(PATTERNS[kind].is_match(w[0]) for w in words)
    ):
        return [(kind, *word.span()) for word in words]
    return [(kind, start, end)]


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_examples(
    documents: DataFrame, labels: str | None, sample_size: int
) -> dict[str | None, list[Row]]:
    """Sample distinct examples per kind by lowest hash. Unlabelled snippets are keyed by None."""
    inputs = {"texts": whole_text()} | (
        {"spans": col(labels).cast(_SPANS)} if labels else {}
    )
    schema = "examples array<struct<kind: string, before: string, value: string, after: string>>"
    examples_df = annotate(documents, schema, lambda: _extract_examples, inputs).select(
        inline("examples")
    )
    has_digits = col("kind").isNull() & col("value").rlike("[0-9]")
    tables = WorkingTables(documents.sparkSession, "span-examples")
    examples_df = tables.save(
        "examples", examples_df.distinct().withColumn("has_digits", has_digits)
    )

    strata = collect_distinct_if_small(
        examples_df.select("kind", "has_digits"), MAX_KINDS + 2
    )
    if strata is None:
        raise ValueError(f"the spans have more than {MAX_KINDS} kinds")
    samples = {kind: [] for kind, _ in strata}
    for kind, with_digits in strata:
        stratum_df = examples_df.filter(
            col("kind").eqNullSafe(kind) & (col("has_digits") == with_digits)
        )
        samples[kind] += stratum_df.orderBy(xxhash64("before", "value", "after")).take(
            sample_size
        )
    tables.discard("examples")
    return samples


def _extract_examples(texts: pa.Array, spans: pa.Array | None = None) -> dict:
    """Extract each text's labelled values, an unlabelled snippet and any first unlabelled number."""
    examples = []
    digit_flags = pc.match_substring_regex(texts, "[0-9]").to_pylist()
    labels_per_text = (
        _find_pattern_spans(texts)
        if spans is None
        else map(_get_complete_spans, spans.to_pylist())
    )
    for text, labels, has_digits in zip(
        texts.to_pylist(), labels_per_text, digit_flags
    ):
        values, gaps, cursor = [], [], 0
        for kind, start, end in sorted(labels, key=itemgetter(1)):
            if 0 <= start < end <= len(text):
                values.append((kind, text[start:end][:MAX_EXAMPLE_LENGTH]))
                gaps.append(text[cursor:start])
                cursor = max(cursor, end)
        gaps.append(text[cursor:])
        positives = [
            (kind, before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS])
            for (kind, value), (before, after) in zip(values, pairwise(gaps))
        ]
        negatives = [max(gaps, key=len) or " "]
        digit_matches = filter(
            None, (re.search("[0-9]", gap) for gap in gaps if has_digits)
        )
        if first_digit := next(digit_matches, None):
            negatives.append(
                first_digit.string[max(first_digit.start() - CONTEXT_CHARS, 0) :]
            )
        examples.append(
            positives
            + [(None, "", snippet[:TRAINING_WINDOW], "") for snippet in negatives]
        )
    return {"examples": examples}


def _get_complete_spans(labels: list[dict | None] | None) -> list[Span]:
    return [
        tuple(span.values())
        for span in labels or ()
        if span and None not in span.values()
    ]


@dataclass(frozen=True)
class _TrainingWindowGenerator:
    """Generates training windows from labelled ``examples``, plain text and non-PII numbers."""

    examples: list[list[Row]]
    fillers: list[str]
    spelled: bool
    random: Random

    def batch(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate a batch of windows and return their encoded symbols and tags."""
        windows = [self._window() for _ in range(TRAINING_BATCH)]
        width = max(len(text) for text, _ in windows)
        symbols = encode_symbols(
            [text.ljust(width) for text, _ in windows], self.spelled
        )
        padded_tags = np.array(
            [tags + [0] * (width - len(tags)) for _, tags in windows]
        )
        return symbols.reshape(-1, width).T, padded_tags.T

    def _window(self) -> tuple[str, list[int]]:
        text, tags = "", []
        while len(text) < TRAINING_WINDOW:
            before, value, after, tag = self._piece()
            text += f"{before}{value}{after} "
            tags += [0] * len(before) + [tag] + [tag and tag + 1] * (len(value) - 1)
            tags += [0] * (len(after) + 1)
        return text, tags

    def _piece(self) -> tuple[str, str, str, int]:
        """Sample (left context, value, right context, tag of the value's first character)."""
        choose = self.random.choice
        draw = self.random.random()
        before = choose(["", "", "", "", "(", '"', "<", ": ", "="])
        after = choose(" " * 12 + ".,.,;:!?)>\"'*#$%&|/").strip() * choose([1, 1, 2, 3])
        if draw < 0.35:
            length = self.random.randint(1, TRAINING_WINDOW)
            return before, choose(self.fillers)[:length], after, 0
        if draw < 0.6:
            template = choose(_NON_PII_FORMATS).replace("#", "0")
            code = re.sub(
                r"\bx+\b",
                lambda m: self.random.randbytes(len(m[0]) // 2).hex(),
                template,
            )
            return before, code, after, 0

        kind_index = self.random.randrange(len(self.examples))
        example = choose(self.examples[kind_index])
        before, after = choose([(before, after), (example.before, example.after)])
        value = example.value
        if example.kind in _PII_FORMATS and choose([False, True]):
            digits = iter(_extract_digits(value))
            replacers = {
                "#": lambda: next(digits, "0"),
                "*": lambda: "".join(digits) or "0",
            }
            value = re.sub(
                "[#*]", lambda m: replacers[m[0]](), choose(_PII_FORMATS[example.kind])
            )
        return before, value, after, 2 * kind_index + 1
