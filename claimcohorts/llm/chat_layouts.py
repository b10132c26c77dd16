"""Normalize chat and instruction records from different layouts to canonical turns, using only SQL functions.

A record's nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint, which
selects the `ChatLayout` used to extract its turns. The hash excludes paths that no layout reads, so IDs
and other metadata do not affect matching. It also excludes paths that a layout explicitly ignores.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    from_json,
    lit,
    map_entries,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import MapType, StructType, VariantType

from claimcohorts.llm.expressions import let, expand_struct
from claimcohorts.operators.joins import lookup_join
from claimcohorts.operators.ranking import with_block_position
from claimcohorts.sources.scratch import materialize

PART_BYTES = 1024**2
# Per-turn overhead on top of the role and text, so that empty turns also count toward the part size.
TURN_BYTES = 32
# Maximum JSON string length accepted by Spark's variant parser, and maximum size of a variant.
MAX_PARSED_CHARS = 20_000_000
MAX_VARIANT_BYTES = 128 * 1024**2

# Dataset-specific role names mapped to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """Extracts one turn with a fixed role by concatenating the non-null, non-empty fields at ``paths``.

    If every field is null or empty, the turn has empty text, or is omitted if it is ``optional``.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n", *(nullif(_get_string(record, path), lit("")) for path in self.paths)
        )
        turns = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnArray:
    """Extracts one turn per element of the array at ``path``, using the fields named by ``role`` and ``text``.

    Roles are mapped through ``role_names``; unmapped roles are unchanged.
    If ``block_text`` is set, the text may also be an array of content blocks. Their ``block_text`` fields
    are joined with newlines, and blocks without that field, such as images, are skipped.
    """

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    block_text: str | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        block_paths = [f"{self.text}[].{self.block_text}"] if self.block_text else []
        return tuple(
            f"{self.path}[].{name}" for name in (self.role, self.text, *block_paths)
        )

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_string(message, self.role)
            canonical_role = (
                coalesce(_map_lookup(self.role_names, role), role)
                if self.role_names
                else role
            )
            return _make_turn(canonical_role, self._text_of(message))

        return transform(_get_array(record, self.path), to_turn)

    def _text_of(self, message: Column) -> Column:
        if not self.block_text:
            return _get_string(message, self.text)
        blocks = transform(
            _get_array(message, self.text),
            lambda block: _get_string(block, self.block_text),
        )
        return coalesce(array_join(blocks, "\n"), _get_string(message, self.text))


@dataclass(frozen=True)
class ChatLayout:
    """A record layout that requires every path in ``parts``, except the optional paths in ``may_lack``.

    A record does not match if it has an extra path that another layout reads, unless that path is in ``ignores``.
    """

    name: str
    parts: tuple[FixedRoleTurn | TurnArray, ...]
    may_lack: tuple[str, ...] = ()
    ignores: frozenset[str] = frozenset()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        for missing in chain.from_iterable(
            combinations(self.may_lack, n) for n in range(len(self.may_lack) + 1)
        ):
            yield hashlib.sha256(
                "\n".join(sorted(self.paths - set(missing))).encode()
            ).hexdigest()


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)


def _make_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", prompt_paths),
            FixedRoleTurn("assistant", (response_path,)),
        ),
        ("system", *prompt_paths[1:]),
    )


_PROMPT_RESPONSE_LAYOUTS = (
    _make_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _make_prompt_response_layout(
        "instruction_response", ("instruction", "context", "input"), "response"
    ),
    _make_prompt_response_layout(
        "prompt_completion", ("prompt", "context", "input"), "completion"
    ),
    _make_prompt_response_layout(
        "prompt_response", ("prompt", "context", "input"), "response"
    ),
    _make_prompt_response_layout("question_answer", ("question", "context"), "answer"),
)
# Datasets with a turn array often duplicate the first or last turn in a separate field.
_PROMPT_RESPONSE_PATHS = frozenset(
    path for layout in _PROMPT_RESPONSE_LAYOUTS for path in layout.paths
) - {"system"}


def _make_turn_array_layout(
    name: str, turns: TurnArray, *optional_paths: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (_SYSTEM_TURN, turns),
        ("system", *optional_paths),
        ignores=_PROMPT_RESPONSE_PATHS,
    )


LAYOUTS = (
    _make_turn_array_layout(
        "canonical", TurnArray("turns", "role", "text", role_names={})
    ),
    _make_turn_array_layout("messages", TurnArray("messages", "role", "content")),
    _make_turn_array_layout(
        "message_blocks",
        TurnArray("messages", "role", "content", block_text="text"),
        "messages[].content",
    ),
    _make_turn_array_layout("speakers", TurnArray("conversations", "from", "value")),
    _make_turn_array_layout(
        "nested_dialog", TurnArray("dialog.turns", "author.role", "body.text")
    ),
    *_PROMPT_RESPONSE_LAYOUTS,
)


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout and add ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` columns.

    ``column`` may contain JSON strings, variants, or structs or maps as read from Parquet. A null field
    counts as present. Records that are null, are not objects or match no layout are kept with null
    ``layout`` and ``turns``; their ``field_paths`` show what a new layout would need to declare. Records
    over the 128 MB variant limit fail the job. Null texts and roles become empty strings.
    Each input row produces one output row, including duplicates. Empty input produces empty output.
    """
    fingerprints = {
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    }
    if len(fingerprints) < sum(2 ** len(layout.may_lack) for layout in layouts):
        raise ValueError("two layouts accept the same field paths")
    declared_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(len(re.findall(r"\.|\[]", path)) + 1 for path in declared_paths)

    def match_layout(paths: Column, ignored: frozenset[str]) -> Column:
        included_paths = lit([path for path in declared_paths if path not in ignored])
        digest = sha2(array_join(array_intersect(included_paths, paths), "\n"), 256)
        return let(
            digest,
            lambda fp: struct(
                fp.alias("fingerprint"), lookup_layout(fp, ignored).alias("layout")
            ),
        )

    def lookup_layout(digest: Column, ignored: frozenset[str]) -> Column:
        candidates = [layout for layout in layouts if ignored <= layout.ignores]
        return coalesce(
            *(
                when(digest.isin(*layout.fingerprints()), layout.name)
                for layout in candidates
            )
        )

    def detect_layout(paths: Column) -> Column:
        def add_fallback(acc: Column, ignored: frozenset[str]) -> Column:
            return let(
                acc,
                lambda match: when(
                    match["layout"].isNull(), match_layout(paths, ignored)
                ).otherwise(match),
            )

        ignored_path_sets = sorted(
            {layout.ignores for layout in layouts if layout.ignores}, key=sorted
        )
        first_match = reduce(
            add_fallback, ignored_path_sets, match_layout(paths, frozenset())
        )
        return let(first_match, lambda match: match.withField("field_paths", paths))

    def add_turns(record: Column, match: Column) -> Column:
        branches = [
            when(
                match["layout"] == layout.name,
                concat(*(part.turns(record) for part in layout.parts)),
            )
            for layout in layouts
        ]
        return match.withField("turns", coalesce(*branches))

    def normalize_record(record: Column) -> Column:
        paths = sort_array(
            transform(
                _extract_field_paths(record, max_depth),
                lambda path: regexp_replace(path, r"^\.", ""),
            )
        )
        return let(let(paths, detect_layout), lambda match: add_turns(record, match))

    return expand_struct(records, let(_as_variant(records, column), normalize_record))


def aggregate_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into size-bounded ``turns`` arrays.

    A conversation of up to ``part_bytes`` becomes one row with ``is_whole`` set. A longer one is split at
    turn boundaries into rows of at most that size plus one turn, with ``part`` ascending from 0, so no task
    has to hold all of it. Concatenating the formatted parts gives the full conversation's formatted text.

    Each row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then by role and
    text (nulls as empty strings). Rows with a null ``conv_id`` form one conversation. Other columns are
    dropped. Empty input produces empty output.
    """
    if part_bytes < 1:
        raise ValueError("a part needs at least one byte")
    turn = _make_turn(col("role"), col("text"))
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        turn.alias("turn"),
    )
    n_bytes = octet_length(turn["role"]) + octet_length(turn["text"]) + TURN_BYTES
    entries_df = _assign_parts(
        df.select("conv_id", entry.alias("entry"), n_bytes.alias("n_bytes")), part_bytes
    )
    sorted_entries = sort_array(collect_list("entry"))
    return entries_df.groupBy("conv_id", "part", "is_whole").agg(
        sorted_entries["turn"].alias("turns")
    )


def _assign_parts(entries_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn to a part. Only oversized conversations are sorted, to compute their turns' byte offsets."""
    sizes_df = entries_df.groupBy("conv_id").agg(F.sum("n_bytes").alias("n_bytes"))
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("conv_id").alias("key")
    oversized_df = materialize(
        sizes_df.where(col("n_bytes") > part_bytes).select(join_key), "long-chats"
    )
    single_part_exprs = ("conv_id", "entry", "0L AS part", "true AS is_whole")
    if oversized_df.isEmpty():
        return entries_df.selectExpr(*single_part_exprs)
    single_part_df, multipart_df = (
        lookup_join(entries_df.select("*", join_key), oversized_df, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    positioned_df = with_block_position(
        multipart_df, ["conv_id"], [col("entry")], weight="n_bytes"
    )
    multipart_exprs = (
        "conv_id",
        "entry",
        f"(position - n_bytes) DIV {part_bytes:d} AS part",
        "false AS is_whole",
    )
    return single_part_df.selectExpr(*single_part_exprs).union(
        positioned_df.selectExpr(*multipart_exprs)
    )


def _as_variant(records: DataFrame, column: str) -> Column:
    data_type = records.select(column).schema[0].dataType
    if isinstance(data_type, VariantType):
        return col(column)
    if isinstance(data_type, StructType | MapType):
        return to_variant_object(column)
    # The variant parser rejects very long strings as malformed. Parsing to a map allows raising that limit.
    n_bytes = octet_length(column)
    fields = from_json(column, "map<string, variant>", {"maxStringLen": 2**31 - 1})
    size_error = raise_error(
        format_string(
            "a record of %d bytes is too large; split it between turns", n_bytes
        )
    )
    return (
        when(n_bytes > MAX_VARIANT_BYTES, size_error)
        .when(n_bytes > MAX_PARSED_CHARS, to_variant_object(fields))
        .otherwise(try_parse_json(column))
    )


def _extract_field_paths(value: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a JSON value, truncated to ``max_depth`` levels."""
    empty_path = array(lit(""))
    if not max_depth:
        return empty_path
    fields = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda entry: struct(
            concat(lit("."), entry["key"]).alias("step"), entry["value"].alias("value")
        ),
    )
    elements = transform(
        value.try_cast("array<variant>"),
        lambda element: struct(lit("[]").alias("step"), element.alias("value")),
    )

    def get_child_paths(child: Column) -> Column:
        return transform(
            _extract_field_paths(child["value"], max_depth - 1),
            lambda suffix: concat(child["step"], suffix),
        )

    return coalesce(
        array_distinct(flatten(transform(coalesce(fields, elements), get_child_paths))),
        empty_path,
    )


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _map_lookup(table: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(table.items()))), key
    )
