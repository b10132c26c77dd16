"""Finding and redacting credentials, with SQL functions alone and no shuffle.

A broad pattern proposes candidates. A random forest, fitted on labelled findings, then removes the
false positives among them: digests, identifiers, placeholders and examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from claimcohorts.llm.expressions import (
    let,
    cumulative_sum,
    temp_column_name,
    expand_struct,
)
from claimcohorts.llm.forest import RandomForest, fit_forest
from claimcohorts.llm.labels import sample_by_hash
from claimcohorts.sources.scratch import passing_scratch

MAX_FINDINGS = 100_000
CONTEXT_CHARS = 32

# Words that announce a password or any credential, and words that announce something which merely looks like one.
PASSWORD_WORDS = "password passwd passphrase passcode pass pwd".split()
CREDENTIAL_WORDS = [
    *PASSWORD_WORDS,
    *"secret token credential bearer apikey accesskey secretkey key auth".split(),
]
NON_SECRET_WORDS = "commit sha md5 hash checksum digest etag uuid revision example sample dummy placeholder".split()
# Words before "key" that make it no secret, and last parts of names that only describe a credential.
NON_SECRET_KEY_WORDS = (
    "sort primary foreign partition cache public lookup group join row map".split()
)
METADATA_WORDS = "type file path dir url name field label length size count policy prompt hint".split()
# Parts of a path that suggest made-up values, and parts that suggest live ones.
SAMPLE_PATH_WORDS = "test example sample fixture mock readme docs".split()
PRODUCTION_PATH_WORDS = "env config settings secret credential deploy prod".split()
# The published beginnings of some providers' keys, of web tokens and of private keys.
KEY_PREFIXES = "AKIA ASIA ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk_live_ AIza eyJ -----BEGIN".split()
# Words of which identifiers and placeholders are made.
DICTIONARY = """
    access account admin api app array auth base buffer build cache change class client code config connection
    controller count create data database default delete dummy encode enter env environ error event example factory
    false field file format get handler here hidden index input insert item key list load local manager message
    model module name none null number object optional param parse password path placeholder private process
    public read redacted replace request required resource response result sample secret server service session set
    settings source string system test the todo token true type undefined update user util value variable version
    with write xxx your
""".split()


def _build_name_part_pattern(words: list[str]) -> str:
    """A pattern for one of the words as the end of a part of a name. A short one has to be that whole part."""
    hump = "(?<=[a-z])(?=[A-Z])"
    long, short = (
        "|".join(word for word in words if (len(word) > 4) == is_long)
        for is_long in (True, False)
    )
    return rf"(?:(?i:{long})|(?:(?<!\pL)|{hump})(?i:{short}))[sS]?(?:(?!\pL)|{hump})"


_CREDENTIAL = _build_name_part_pattern(CREDENTIAL_WORDS)
_TOKEN_CHARACTER = "[A-Za-z0-9_+/-]"
# A reference, a template, a call or an attribute.
_CODE = r"^(?:\$[{(]|\$[A-Z_]+$|\{|%\(|<.*>$|\[.*]$)|^[A-Za-z_][\w.]*+[(\[]|^[A-Za-z_]++(?:\.[A-Za-z_]++)++$"

# A lead announces a value. It is matched along with it, but not redacted.
_OPERATOR = r"""["']?[ \t]*+(?>:=|=>|=++|:)[ \t]*+"""
_SEPARATOR = rf"(?>{_OPERATOR}|[ \t]++(?i:is|was):?[ \t]++)"
_CREDENTIAL_NAME = rf"(?=\w*?{_CREDENTIAL})\w++(?<!(?i:{'|'.join(METADATA_WORDS)}))"
# Looking for the link first spares nearly every word of a text the search for a name.
_ASSIGNMENT = rf"""(?<!\w)(?=\w++{_OPERATOR}){_CREDENTIAL_NAME}{_OPERATOR}["']?+"""
_CREDENTIAL_PREFIX = (
    rf"""(?<!\w)(?=\w++{_SEPARATOR}){_CREDENTIAL_NAME}{_SEPARATOR}["']?+"""
)
_AUTH_SCHEME = r"(?i:basic|bearer|token)[ \t]++"
_AUTH_HEADER = rf"""(?<!\w)(?i:authorization){_OPERATOR}["']?{_AUTH_SCHEME}"""
_URL_USER = r"://[^\s:/@]*+:"
_VALUE_PREFIX = f"{_CREDENTIAL_PREFIX}|{_AUTH_HEADER}|{_URL_USER}"

# A value in quotes runs to the closing one. A bare one ends at a blank, a comma or a semicolon, or with its sentence.
_QUOTED_VALUE = "|".join(
    rf"(?<={q})(?=(?:[^{q}\\]|\\.){{4}})(?:[^{q}\\\r\n]++|\\.)++(?={q})" for q in "\"'"
)
_UNQUOTED_VALUE = rf"""(?!\w++://|{_ASSIGNMENT})(?=[^\s"',;]{{4}})(?:[^\s"',;.]++|\.++(?=[^\s"',;]))++"""
_PEM_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_LINE_BREAK = r"(?:\s|\\[rn])++"
# An encrypted key starts with headers. A key whose last line is missing reaches as far as its encoded lines do.
_PRIVATE_KEY = (
    rf"-----BEGIN {_PEM_LABEL}(?:{_LINE_BREAK}[A-Za-z-]++: [^\r\n\\]++)*+"
    rf"(?:[A-Za-z0-9+/=\s\\]++-----END {_PEM_LABEL}|(?:{_LINE_BREAK}[A-Za-z0-9+/=]{{20,}}+)++)"
)
_CANDIDATE = "|".join(
    [
        f"(?:{_CREDENTIAL_PREFIX}|{_AUTH_HEADER})(?!-----BEGIN )(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})",
        rf"{_URL_USER}[^\s/@]++(?=@)",
        _PRIVATE_KEY,
        rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{20}})"
        rf"(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|(?={'|'.join(KEY_PREFIXES)}|[A-Za-z_+/-]*+\d){_TOKEN_CHARACTER}++={{0,2}})",
    ]
)


@passing_scratch()
def fit_secret_filter(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    n_trees: int = 25,
    max_depth: int = 10,
) -> RandomForest:
    """Fit the forest on up to ``max_findings`` distinct labelled findings, picked by their hash.

    A finding has a ``value``, the text ``before`` and ``after`` it, the ``path`` of its file, and
    ``is_secret``. Findings without a value or label are left out, and none at all are refused.
    """
    labelled = findings.select("value", "before", "after", "path", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = sample_by_hash(labelled.distinct(), max_findings, *labelled.columns)
    features = extract_candidate_features(
        *(coalesce(name, lit("")) for name in ("value", "before", "after", "path"))
    )
    return fit_forest(
        sample.select(inline(array(features)), "is_secret"),
        "is_secret",
        n_trees,
        max_depth,
    )


def scan_for_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path: str | None = None,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add each ``text``'s ``findings``, their numbers ``n_candidates`` and ``n_secrets``, and the ``redacted`` text.

    A finding has a ``start`` and ``end`` in code points, its ``score`` (the share of trees that call it
    a secret) and ``is_secret``, which a tie with ``min_score`` satisfies. Findings hold no values, so
    they can be shared. ``path`` names a column that says where a document came from; null is no hint.

    Null and empty texts have no findings and stay as they are. Texts are read whole, every row gets
    its own result, and no rows give no rows.
    """
    found = temp_column_name()
    location = coalesce(col(path).cast("string") if path else lit(""), lit(""))
    text = coalesce("text", lit(""))
    parsed = let(
        regexp_extract_all(text, lit(_CANDIDATE), 0),
        lambda matches: _split_candidates(text, matches, location),
    )
    candidates = col(found)["candidates"]
    gaps = col(found)["gaps"]
    scores = expr(
        f"transform({found}.candidates, candidate -> {forest.vote_sql('candidate.features')})"
    )

    def finding(candidate: Column, score: Column) -> Column:
        ends = (candidate[side].alias(side) for side in ("start", "end"))
        return struct(
            *ends, score.alias("score"), (score >= min_score).alias("is_secret")
        )

    def report(findings: Column) -> Column:
        def rewritten(candidate: Column, i: Column) -> Column:
            value = when(findings[i]["is_secret"], mask).otherwise(candidate["value"])
            return concat(candidate["lead"], value, gaps[i + 1])

        redacted = concat_ws("", gaps[0], transform(candidates, rewritten))
        return struct(
            findings.alias("findings"),
            size(findings).cast("bigint").alias("n_candidates"),
            size(array_remove(findings["is_secret"], False))
            .cast("bigint")
            .alias("n_secrets"),
            when(col("text").isNotNull(), redacted).alias("redacted"),
        )

    with_candidates = docs.withColumn(found, explode(array(parsed)))
    return expand_struct(
        with_candidates, let(zip_with(candidates, scores, finding), report)
    ).drop(found)


def extract_candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """What the forest sees of a candidate: its length, characters, dictionary words, path and neighbours."""

    def share(n_characters: Column) -> Column:
        return n_characters / greatest(length(value), lit(1))

    def matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def mentions(text: Column, words: list[str]) -> Column:
        """Whether one of the words stands alone, or as a part of a name such as API_KEY or apiKey."""
        return text.rlike(
            rf"(?:(?<!\pL)|(?<=[a-z])(?=[A-Z]))(?i:{'|'.join(words)})s?(?!\p{{Ll}})"
        )

    def announces(words: str) -> Column:
        return before.rlike(rf"{words}\w*+(?i: is| was)?\W*$")

    before = right(regexp_replace(before, r"[ \t]+", " "), lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    any_word = f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
    features = {
        "length": length(value),
        "class_transitions": share(matches("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") - 1),
        "digit_transitions": share(matches("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")),
        "case_transitions": share(matches("[a-z](?=[A-Z])")),
        "repeats": share(matches(r"(.)(?=\1)")),
        "digits": share(matches("[0-9]")),
        "punctuation": share(matches("[^A-Za-z0-9]")),
        "dictionary_coverage": share(
            length(value) - length(regexp_replace(value, any_word, ""))
        ),
        "capitals": share(matches("[A-Z]")),
        "blanks": share(matches(" ")),
        "is_code": value.rlike(_CODE),
        "holds_credential": value.rlike(
            rf"(?<!\w)(?:{'|'.join(KEY_PREFIXES)})|{_ASSIGNMENT}\w|{_URL_USER}[^\s/@]++@"
        ),
        "in_sample_path": mentions(path, SAMPLE_PATH_WORDS),
        "in_live_path": mentions(path, PRODUCTION_PATH_WORDS),
        "is_named_credential": announces(_CREDENTIAL)
        | before.rlike(f"(?:{_AUTH_SCHEME}|{_URL_USER})$"),
        "is_named_password": announces(_build_name_part_pattern(PASSWORD_WORDS))
        | before.rlike(f"{_URL_USER}$"),
        "is_plain_key": before.rlike(
            rf"(?i)(?:{'|'.join(NON_SECRET_KEY_WORDS)})[ _-]?keys?(?: is| was)?\W*$"
        ),
        "is_spoken": before.rlike(r"(?i) (?:is|was) $"),
        "harmless_before": mentions(before, NON_SECRET_WORDS),
        "harmless_after": mentions(after, NON_SECRET_WORDS),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _split_candidates(text: Column, matches: Column, path: Column) -> Column:
    """The text as ``candidates`` and the ``gaps`` around them, of which there is one more."""

    def describe(gaps: Column, ends: Column) -> Column:
        def candidate(match: Column, i: Column) -> Column:
            lead = regexp_extract(match, f"^(?:{_VALUE_PREFIX})(?!=*$)", 0)
            value = substr(match, length(lead) + 1)
            around = array(
                value, concat(right(gaps[i], lit(CONTEXT_CHARS)), lead), gaps[i + 1]
            )
            return struct(
                lead.alias("lead"),
                value.alias("value"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                let(
                    around,
                    lambda texts: extract_candidate_features(
                        texts[0], texts[1], texts[2], path
                    ),
                ).alias("features"),
            )

        return struct(
            transform(matches, candidate).alias("candidates"), gaps.alias("gaps")
        )

    def locate(gaps: Column) -> Column:
        steps = transform(
            matches, lambda match, i: (length(gaps[i]) + length(match)).cast("bigint")
        )
        return let(cumulative_sum(steps), lambda ends: describe(gaps, ends))

    # Most texts have no candidate, and are then searched only once.
    return let(
        when(size(matches) > 0, split(text, _CANDIDATE)).otherwise(array(text)), locate
    )
