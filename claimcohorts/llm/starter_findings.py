"""Synthetic training data to bootstrap a secret filter for users who have no labelled findings yet.

All values are randomly generated from a fixed seed. None is, or ever was, a real credential.
"""

import json
from base64 import b64encode
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from claimcohorts.llm.secret_scan import DICTIONARY

N_PER_KIND = 400

# Context for generated findings: prefixes, suffixes and file paths.
PASSWORD_PREFIXES = (
    "password=",
    "DB_PASSWORD: ",
    "passwd = '",
    "SMTP_PASS=",
    "Pwd=",
    '"password2": "',
    "postgres://app:",
)
QUOTED_PASSWORD_PREFIXES = ('password = "', "passphrase: '", '"db_pass": "')
PROSE_PASSWORD_PREFIXES = ("my password is ", "the admin passphrase was ")
API_KEY_PREFIXES = (
    'token = "',
    '"apiKey": "',
    "export SECRET_KEY=",
    "key: ",
    "sample run with token=",
    "SECRET_KEY_BASE=",
)
AUTH_HEADER_PREFIXES = (
    "Authorization: Basic ",
    '"authorization": "Basic ',
    "Authorization: Bearer ",
)
ASSIGNMENT_PREFIXES = (*PASSWORD_PREFIXES, *API_KEY_PREFIXES)
CREDENTIAL_PREFIXES = (
    *ASSIGNMENT_PREFIXES,
    *PROSE_PASSWORD_PREFIXES,
    *AUTH_HEADER_PREFIXES,
    "our API key is ",
)
PROSE_PREFIXES = (
    *PROSE_PASSWORD_PREFIXES,
    "the key is ",
    "her secret was ",
    "a token is ",
    "the pass is ",
)
NON_SECRET_KEY_PREFIXES = (
    "sort key: ",
    "primary_key = ",
    "cacheKey: '",
    '"partition_key": "',
    "the foreign key is ",
)
NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "as shown in ",
    "value: ",
    "return ",
    "(",
    "the result was ",
)
HASH_AND_ID_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5=",
    '"checksum": "',
    "ETag: ",
    "uuid = ",
    "at revision ",
    "digest ",
)
SUFFIXES = (
    "",
    ".",
    " and so on",
    "\n",
    ", which is",
    ",\n",
    " # do not share",
    " before the commit",
)
EXAMPLE_SUFFIXES = (" # example", " (a sample value)", " // dummy")
SAMPLE_PATHS = ("docs/setup.md", "tests/test_io.py", "examples/client.js")
PATHS = (
    "",
    "web/page",
    "src/main.py",
    ".env",
    "config/prod.yml",
    "deploy/run.sh",
    *SAMPLE_PATHS,
)
PLACEHOLDERS = (
    "changeme",
    "xxxxxxxxxxxxxxxx",
    "********",
    "<password>",
    "[SECRET]",
    "00000000",
    "undefined",
)
# Common password components, and non-secret text that follows "password" or "key" in prose and UI messages.
COMMON_PASSWORD_WORDS = "admin summer winter dragon horse monkey welcome tiger coffee london sunshine staple secret pass".split()
KEYBOARD_ROWS = (
    "qwertyuiop",
    "asdfghjkl",
    "zxcvbnm",
    "1234567890",
    "1q2w3e4r5t",
    "1qaz2wsx3edc",
)
PROSE_WORDS = "incorrect expired required stored that simple patience missing never hashed invalid well-known".split()
UI_MESSAGES = (
    "Enter your password",
    "must not be empty",
    "Forgot your password?",
    "The two entries do not match.",
)

_COLUMN_TYPES = {
    "value": "string",
    "before": "string",
    "after": "string",
    "path": "string",
    "is_secret": "boolean",
}
_HEX = digits + "abcdef"
_MIXED = ascii_letters + digits


def generate_starter_findings(
    spark: SparkSession, n_per_kind: int = N_PER_KIND, seed: int = 0
) -> DataFrame:
    """Generate labelled synthetic findings covering common credential formats and typical false positives."""
    generator = _ValueGenerator(seed)
    kinds = [
        (
            True,
            generator.provider_key,
            CREDENTIAL_PREFIXES + NEUTRAL_PREFIXES + NEUTRAL_PREFIXES,
            SUFFIXES,
            PATHS,
        ),
        (True, generator.random_token, CREDENTIAL_PREFIXES, SUFFIXES, PATHS),
        (True, generator.password, CREDENTIAL_PREFIXES, SUFFIXES, PATHS),
        (
            True,
            generator.chosen_password,
            PASSWORD_PREFIXES + PROSE_PASSWORD_PREFIXES,
            SUFFIXES,
            PATHS,
        ),
        (True, generator.weak_password, PASSWORD_PREFIXES, SUFFIXES, PATHS),
        (True, generator.passphrase, QUOTED_PASSWORD_PREFIXES, SUFFIXES, PATHS),
        (True, generator.encoded_login, AUTH_HEADER_PREFIXES, SUFFIXES, PATHS),
        (False, generator.remark, PROSE_PREFIXES + API_KEY_PREFIXES, SUFFIXES, PATHS),
        (False, generator.message, QUOTED_PASSWORD_PREFIXES, SUFFIXES, PATHS),
        (False, generator.row_key, NON_SECRET_KEY_PREFIXES, SUFFIXES, PATHS),
        (False, generator.placeholder, PASSWORD_PREFIXES, SUFFIXES, PATHS),
        (False, generator.random_token, HASH_AND_ID_PREFIXES, SUFFIXES, PATHS),
        (
            False,
            generator.opaque_id,
            NEUTRAL_PREFIXES + HASH_AND_ID_PREFIXES,
            SUFFIXES,
            PATHS,
        ),
        (
            False,
            generator.identifier,
            CREDENTIAL_PREFIXES + NEUTRAL_PREFIXES,
            SUFFIXES,
            PATHS,
        ),
        (False, generator.placeholder, CREDENTIAL_PREFIXES, SUFFIXES, PATHS),
        (
            False,
            generator.random_token,
            CREDENTIAL_PREFIXES,
            EXAMPLE_SUFFIXES,
            SAMPLE_PATHS,
        ),
    ]
    rows = [
        (value_fn(), *generator.place(*context), label)
        for label, value_fn, *context in kinds
        for _ in range(n_per_kind)
    ]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _COLUMN_TYPES.items()
    )
    rows_json = json.dumps([dict(zip(_COLUMN_TYPES, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )


class _ValueGenerator(Random):
    def text(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def place(self, *choices: tuple[str, ...]) -> tuple[str, str, str]:
        """Pick a prefix, suffix and path, prepending any closing delimiter the prefix requires to the suffix."""
        prefix, suffix, path = map(self.choice, choices)
        terminator = (
            prefix[-1]
            if prefix.endswith(("'", '"'))
            else "@db.invalid" if "://" in prefix else ""
        )
        return prefix, terminator + suffix, path

    def provider_key(self) -> str:
        keys = [
            self.choice(["AKIA", "ASIA"]) + self.text(ascii_uppercase + digits, 16),
            self.choice(["ghp_", "glpat-", "sk_live_", "AIza"])
            + self.text(_MIXED, 20, 24, 35, 36),
            f"xoxb-{self.text(digits, 12)}-{self.text(_MIXED, 24)}",
            f"eyJ{self.text(_MIXED, 33)}.eyJ{self.text(_MIXED, 40, 120)}.{self.text(_MIXED, 43)}",
            f"-----BEGIN PRIVATE KEY-----\n{self.text(_MIXED + '+/', 64, 800)}\n-----END PRIVATE KEY-----",
        ]
        return self.choice(keys)

    def random_token(self) -> str:
        return self.text(
            self.choice([_HEX, _HEX, _MIXED, _MIXED + "+/"]), 20, 24, 32, 40, 44, 64
        )

    def password(self) -> str:
        return self.text(self.choice([_HEX, _MIXED, _MIXED + "!#%&"]), *range(8, 20))

    def word(self) -> str:
        syllables = (
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )
        return self.choice([self.choice(COMMON_PASSWORD_WORDS), "".join(syllables)])

    def chosen_password(self) -> str:
        word = self.choice([str.capitalize, str.lower])(
            self.word() + self.choice(["", "", self.word()])
        )
        base = (
            word.translate(str.maketrans("aeos", "@30$"))
            if self.random() < 0.25
            else word
        )
        number, symbol = self.choice(
            [str(self.randint(1960, 2030)), self.text(digits, 1, 2, 3)]
        ), self.text("!@#_", 0, 1)
        return base + self.choice([number + symbol, symbol + number])

    def weak_password(self) -> str:
        keyboard_walk = self.choice(KEYBOARD_ROWS)[: self.randint(5, 12)]
        return self.choice(
            [
                keyboard_walk,
                self.word() + self.word(),
                self.text(ascii_lowercase, 6, 8, 11),
            ]
        )

    def passphrase(self) -> str:
        words = [
            self.chosen_password(),
            self.text(digits, 1, 2),
            "my",
            *(self.word() for _ in range(3)),
        ]
        return " ".join(self.sample(words, self.randint(3, 5)))

    def encoded_login(self) -> str:
        return b64encode(
            f"{self.word()}:{self.choice([self.word, self.chosen_password])()}".encode()
        ).decode()

    def remark(self) -> str:
        return self.choice([self.choice(PROSE_WORDS), self.word()])

    def message(self) -> str:
        return self.choice(
            [
                self.choice(UI_MESSAGES),
                " ".join(self.sample(DICTIONARY, 3)).capitalize(),
            ]
        )

    def row_key(self) -> str:
        date = f"{self.randint(1990, 2030)}-{self.randint(1, 12):02d}-{self.randint(1, 28):02d}"
        return self.choice(
            [
                date,
                f"{self.word()}_{self.text(digits, 2, 6)}",
                self.text(digits, 4, 9),
                self.opaque_id(),
            ]
        )

    def opaque_id(self) -> str:
        uuid = "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12))
        numbered_word = self.text(ascii_lowercase, 6, 12, 20) + self.text(
            digits, 1, 4, 16
        )
        return self.choice(
            [
                uuid,
                numbered_word,
                self.text(digits, 20, 24),
                self.text(_HEX, 24, 32, 40, 64),
            ]
        )

    def identifier(self) -> str:
        words = [*self.sample(DICTIONARY, 4), self.text(digits, 1, 2, 3)]
        return self.choice(
            [
                "_".join(words),
                "/".join(words),
                words[0] + "".join(map(str.capitalize, words[1:])),
            ]
        )

    def placeholder(self) -> str:
        name = "_".join(self.sample(DICTIONARY, 2))
        references = [
            f"your_{name}_here",
            f"${{{name.upper()}}}",
            f"{self.choice(DICTIONARY)}.{name}()",
        ]
        code = self.choice(
            [
                f"self.{name}",
                f"read_{self.word()}(",
                f"{{{{{self.word()}}}}}",
                f"${name.upper()}",
                name,
            ]
        )
        word = self.choice([str.lower, str.capitalize])(self.choice(DICTIONARY))
        return self.choice(
            [self.choice(PLACEHOLDERS), self.choice(references), code, word]
        )
