"""Convert chat records of different layouts to a single training format with a loss mask, and parse that format back.

Each record is a JSON object. Its schema fingerprint, a hash of its nested field paths, selects the layout used to
extract its turns, so one table may mix prompts, instructions and message lists from any source. A template then wraps
the turns in delimiters. Delimiters that occur inside a text are escaped, so message content cannot inject another turn.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import cycle, product
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fairway.operators.ordered import running_window

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_SCHEMA = "array<struct<role: string, text: string>>"

MAX_BROADCAST_IDS = 1_000_000
FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TurnRule:
    """Rule that extracts one turn per value at the path ``each``, which defaults to the record itself.

    The turn's text is the values at the ``text`` paths, joined by blank lines. Its role is the value at ``role_at``,
    mapped through ``aliases``, or ``role`` if ``role_at`` is not set; a tuple of roles is assigned round-robin. An
    ``optional`` turn is skipped if its text is empty.

    In a path, ``[]`` expands a list. The empty path refers to the value itself.
    """

    text: Sequence[str]
    role: str | tuple[str, ...] = ""
    role_at: str | None = None
    each: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False


class ChatLayout(NamedTuple):
    """Turn extraction rules for records that contain all the ``required`` paths."""

    name: str
    required: set[str]
    turns: Sequence[TurnRule]


SYSTEM_PROMPT_RULE = TurnRule(
    ["system", "system[].text", "system_prompt", "system_instruction.parts[].text"],
    SYSTEM,
    optional=True,
)
# Chat history, stored as [request, response] pairs.
HISTORY_RULE = TurnRule([""], (USER, ASSISTANT), each="history[][]")
CONTENT_PATHS = ["content", "content[]", "content[].text", "text", "parts[].text"]
ROLE_ALIASES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
# If several layouts match a record, the one with the most required paths is used. Ties go to the first one listed.
LAYOUTS = (
    ChatLayout(
        "messages",
        {"messages[].role"},
        [
            SYSTEM_PROMPT_RULE,
            TurnRule(CONTENT_PATHS, role_at="role", each="messages[]"),
        ],
    ),
    ChatLayout(
        "speakers",
        {"conversations[].from", "conversations[].value"},
        [
            SYSTEM_PROMPT_RULE,
            TurnRule(
                ["value"], role_at="from", each="conversations[]", aliases=ROLE_ALIASES
            ),
        ],
    ),
    ChatLayout(
        "conversation",
        {"conversations[].role"},
        [
            SYSTEM_PROMPT_RULE,
            TurnRule(
                CONTENT_PATHS,
                role_at="role",
                each="conversations[]",
                aliases=ROLE_ALIASES,
            ),
        ],
    ),
    ChatLayout(
        "contents",
        {"contents[].role", "contents[].parts"},
        [
            SYSTEM_PROMPT_RULE,
            TurnRule(
                CONTENT_PATHS, role_at="role", each="contents[]", aliases=ROLE_ALIASES
            ),
        ],
    ),
    ChatLayout(
        "instruction",
        {"instruction"},
        [
            SYSTEM_PROMPT_RULE,
            HISTORY_RULE,
            TurnRule(["instruction", "input", "context"], USER),
            TurnRule(["output", "response"], ASSISTANT),
        ],
    ),
    ChatLayout(
        "prompt",
        {"prompt"},
        [
            SYSTEM_PROMPT_RULE,
            HISTORY_RULE,
            TurnRule(["prompt"], USER),
            TurnRule(["completion", "response", "chosen"], ASSISTANT),
        ],
    ),
    ChatLayout(
        "prompt messages",
        {"prompt[].role", "completion[].role"},
        [
            TurnRule(CONTENT_PATHS, role_at="role", each="prompt[]"),
            TurnRule(CONTENT_PATHS, role_at="role", each="completion[]"),
        ],
    ),
    ChatLayout(
        "question",
        {"question", "answer"},
        [
            SYSTEM_PROMPT_RULE,
            TurnRule(["question"], USER),
            TurnRule(["answer"], ASSISTANT),
        ],
    ),
    ChatLayout(
        "authored turn",
        {"author.role"},
        [TurnRule(["content.parts[]"], role_at="author.role")],
    ),
    ChatLayout("turn", {"role"}, [TurnRule(CONTENT_PATHS, role_at="role")]),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat delimiters: ``begin`` starts a conversation, and ``roles`` maps each role to an opening and closing pair.

    Any ``other`` role uses three delimiters: before the role name, before the text and after the text.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        for delim, other in product(self.marks, repeat=2):
            suffixes = [delim[i:] for i in range(delim == other, len(delim))]
            if (
                len(delim) < 2
                or "\\" in delim
                or any(suffix.startswith(other[: len(suffix)]) for suffix in suffixes)
            ):
                raise ValueError(
                    f"The mark {delim!r} is too short, holds a backslash or overlaps {other!r}"
                )
        if len(
            {self.other[0], *(opening for opening, _ in self.roles.values())}
        ) <= len(self.roles):
            raise ValueError("Every role needs an opening mark of its own")

    @property
    def marks(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(delim for delims in self.roles.values() for delim in delims),
            }
        )

    def inside_mark(self, backslash: str = "") -> str:
        """Return a regex matching the position after a delimiter's first character, or the ``backslash`` there.

        Escaping inserts one backslash at that position, even if some are already present, and changes no other text.
        """
        patterns = (
            rf"(?<={re.escape(delim[0])}){backslash}(?=\\*+{re.escape(delim[1:])})"
            for delim in self.marks
        )
        return "|".join(patterns)


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        SYSTEM: ("<<SYS>>", "<</SYS>>"),
        USER: ("[INST]", "[/INST]"),
        ASSISTANT: ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
CHATML_TEMPLATE = ChatTemplate(
    begin="<|begin|>", roles={}, other=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training text and loss mask for each conversation from a table with one row per turn."""
    turns_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    record = to_json(struct("role", "text"), {"ignoreNullFields": "false"})
    return format_chats(
        turns_df.select(
            "conv_id", col("turn").alias("position"), record.alias("record")
        )
    )


def normalize_turns(record: Column, layouts: Sequence[ChatLayout] = LAYOUTS) -> Column:
    """Parse a JSON record into a struct of ``fingerprint``, ``layout`` name and ``turns`` (``role`` and ``text``).

    A null role or text becomes an empty string, and numbers and booleans keep their JSON representation. A record that
    is null, is not a JSON object or matches no layout gets a null layout and no turns.
    """
    schema = StructType.fromDDL(
        f"fingerprint string, layout string, turns {TURNS_SCHEMA}"
    )

    @arrow_udf(schema)
    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=str
        ).decode
        layout_cache = {}

        def normalize_record(text: str | None) -> tuple:
            try:
                value = decode(text or "")
                paths = set(_iter_field_paths(value))
            except (ValueError, RecursionError):
                return None, None, []
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                if len(layout_cache) == FINGERPRINT_CACHE_SIZE:
                    layout_cache.clear()
                candidates = (layout for layout in layouts if layout.required <= paths)
                layout_cache[fingerprint] = max(
                    candidates, key=lambda layout: len(layout.required), default=None
                )
            if not (layout := layout_cache[fingerprint]):
                return fingerprint, None, []
            return (
                fingerprint,
                layout.name,
                [turn for rule in layout.turns for turn in _extract_turns(rule, value)],
            )

        for batch in batches:
            yield pa.array(
                [normalize_record(text.as_py()) for text in batch],
                to_arrow_type(schema),
            )

    return normalize_batches(record)


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    part_bytes: int = 1_000_000,
) -> DataFrame:
    """Format the turns in the JSON ``record`` values of each ``conv_id`` as one text, ordered by ``position``.

    Returns ``conv_id``, ``text`` and ``loss_spans``, which holds the zero-based ``start`` and the ``length`` of each
    assistant text in code points. The ``layouts`` column lists the matched layouts, and ``n_unread`` counts the records
    that matched none.

    Each conversation produces one row, with ``part`` 0 and ``is_whole`` true, unless its records exceed ``part_bytes``.
    It is then split at record boundaries into parts of about that size; concatenating their texts in ``part`` order
    gives the full text. This way no task holds more than a part, and the texts of normal-sized conversations are
    shuffled only once.

    A null ``conv_id`` is treated as a regular grouping key. Null positions sort last, ties are broken by role and text,
    and duplicate rows produce duplicate turns. Texts are never truncated, and empty ones are kept. Empty input returns
    no rows, and extra columns are ignored.
    """
    df = records_df.select("conv_id", "position", "record")
    size = coalesce(octet_length("record"), lit(0)) + 1
    long_ids = (
        df.groupBy(col("conv_id").alias("id"))
        .agg(F.sum(size).alias("n"))
        .where(col("n") > part_bytes)
    )
    n_long = long_ids.count()

    def normalize_records(input_df: DataFrame) -> DataFrame:
        normalized = normalize_turns(col("record"), layouts).alias("reading")
        return input_df.select("*", normalized).select(
            "conv_id", "position", size.alias("size"), "reading.*"
        )

    single_part_columns = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if n_long:
        long_ids = (
            broadcast(long_ids)
            if n_long <= MAX_BROADCAST_IDS
            else long_ids.hint("rebalance")
        )
        short_df, long_df = (
            df.join(long_ids, col("conv_id").eqNullSafe(col("id")), how)
            for how in ("anti", "semi")
        )
        # The order of duplicate rows does not matter, but they need a unique tiebreaker to be spread across tasks.
        indexed_df = normalize_records(long_df).withColumns(
            {"last": isnull("position"), "copy": monotonically_increasing_id()}
        )
        split_df = running_window(
            indexed_df,
            ["conv_id"],
            ["last", "position", "turns", "copy"],
            {"reach": col("size")},
        )
        part = floor((col("reach") - col("size")) / part_bytes)
        split_df = split_df.withColumns({"part": part, "is_whole": lit(False)}).drop(
            "last", "copy", "reach"
        )
        df = (
            normalize_records(short_df)
            .withColumns(single_part_columns)
            .unionByName(split_df)
        )
    else:
        df = normalize_records(df).withColumns(single_part_columns)

    def escape_delimiters(text: Column) -> Column:
        may_contain_delim = text.rlike(
            f"[{re.escape(''.join(delim[0] for delim in template.marks))}]"
        )
        return when(
            may_contain_delim, regexp_replace(text, template.inside_mark(), r"\\")
        ).otherwise(text)

    def format_turn(turn: Column) -> Column:
        opening = concat(
            lit(template.other[0]), escape_delimiters(turn.role), lit(template.other[1])
        )
        closing = lit(template.other[2])
        for role, (role_opening, role_closing) in template.roles.items():
            opening = when(turn.role == role, role_opening).otherwise(opening)
            closing = when(turn.role == role, role_closing).otherwise(closing)
        return struct(
            turn.role.alias("role"),
            array(opening, escape_delimiters(turn.text), closing).alias("pieces"),
        )

    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        text_length = length(turn.pieces[1])
        closing_length = length(turn.pieces[2])
        start = length(prefix) + end_offset - closing_length - text_length
        return when(
            turn.role == ASSISTANT,
            struct(start.alias("start"), text_length.alias("length")),
        )

    sorted_turns = sort_array(
        collect_list(struct(isnull("position"), "position", "turns"))
    )["turns"]
    prefix = when(col("part") == 0, template.begin).otherwise("")
    end_offsets = _prefix_sums(
        transform("turns", lambda turn: sum(length(turn.pieces[i]) for i in range(3)))
    )
    return (
        df.groupBy("conv_id", "part", "is_whole")
        .agg(
            transform(flatten(sorted_turns), format_turn).alias("turns"),
            sort_array(collect_set("layout")).alias("layouts"),
            count_if(isnull("layout")).alias("n_unread"),
        )
        .select(
            "conv_id",
            "part",
            "is_whole",
            concat(prefix, array_join(flatten("turns.pieces"), "")).alias("text"),
            array_compact(zip_with("turns", end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
            "layouts",
            "n_unread",
        )
    )


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each formatted ``text``, adding its ``turns`` and ``loss_text``, the unescaped text in its loss spans.

    Both columns are null if the text is not a valid sequence of turns for the template.
    """
    schema = StructType.fromDDL(f"turns {TURNS_SCHEMA}, loss_text string")
    delim_pattern = re.compile(f"({'|'.join(map(re.escape, template.marks))})")
    escape_pattern = re.compile(template.inside_mark(backslash=r"\\"))
    role_by_delims = {delims: role for role, delims in template.roles.items()}

    def unescape(text: str) -> str:
        return escape_pattern.sub("", text) if "\\" in text else text

    def parse_text(text: str | None, spans: list[dict] | None) -> tuple | None:
        if text is None:
            return None
        unexpected_text, *segments = delim_pattern.split(
            text.removeprefix(template.begin)
        )
        delims = tuple(segments[::2])
        texts = segments[1::2]
        turns = []
        i = 0
        while i < len(delims) and not unexpected_text:
            if delims[i : i + 3] == template.other:
                role, i = unescape(texts[i]), i + 1
            elif (role := role_by_delims.get(delims[i : i + 2])) is None:
                return None
            turns.append((role, unescape(texts[i])))
            unexpected_text, i = texts[i + 1], i + 2
        loss_texts = (
            text[span["start"] : span["start"] + span["length"]] for span in spans or ()
        )
        return None if unexpected_text else (turns, "".join(map(unescape, loss_texts)))

    @arrow_udf(schema)
    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_text, texts.to_pylist(), spans.to_pylist()), to_arrow_type(schema)
        )

    parsed_df = formatted_df.withColumn("turns", parse_batch("text", "loss_spans"))
    return parsed_df.withColumns({name: col("turns")[name] for name in schema.names})


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums. The stride doubles on each pass, as appending one sum at a time is quadratic."""

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(sums: Column) -> Column:
        last_step = length(F.bin(greatest(F.size(sums) - 1, lit(0)))) - 1
        return aggregate(sequence(lit(0), last_step), sums, apply_scan_step)

    # Bind the array to a lambda variable so that its expression is evaluated only once.
    return transform(array(values), scan)[0]


def _iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Recursively yield the path of every field and list element in ``value``."""
    if isinstance(value, dict):
        children = (
            (f"{path}.{name}" if path else name, child) for name, child in value.items()
        )
    else:
        children = (
            ((f"{path}[]", element) for element in value)
            if isinstance(value, list)
            else ()
        )
    for child_path, child in children:
        yield child_path
        yield from _iter_field_paths(child, child_path)


def _get_values_at_path(value: Any, path: str) -> list:
    values = [value]
    for segment in re.findall(r"\[\]|[^.[]+", path):
        if segment == "[]":
            values = [
                element for node in values if isinstance(node, list) for element in node
            ]
        else:
            values = [
                node[segment]
                for node in values
                if isinstance(node, dict) and segment in node
            ]
    return values


def _extract_turns(rule: TurnRule, record: dict) -> Iterator[tuple[bytes, bytes]]:
    """Yield the turns matched by ``rule`` as ``(role, text)`` byte strings.

    They are encoded here because JSON can represent lone surrogates, which are invalid in UTF-8.
    """

    def get_texts(value: Any, *paths: str) -> list[str]:
        scalars = (
            item
            for path in paths
            for item in _get_values_at_path(value, path)
            if isinstance(item, (str, bool))
        )
        return [
            item if isinstance(item, str) else json.dumps(item)
            for item in scalars
            if item != ""
        ]

    default_roles = cycle([rule.role] if isinstance(rule.role, str) else rule.role)
    for value, default_role in zip(
        _get_values_at_path(record, rule.each), default_roles
    ):
        role = "".join(get_texts(value, rule.role_at)) if rule.role_at else default_role
        text = "\n\n".join(get_texts(value, *rule.text))
        if text or not rule.optional:
            yield rule.aliases.get(role, role).encode(errors="replace"), text.encode(
                errors="replace"
            )
