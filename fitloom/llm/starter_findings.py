"""Synthetic labelled findings to bootstrap a secret scanner until reviewed findings from the corpus are available.

Every value is randomly generated to resemble a credential or a common false positive. None is a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.secret_scan import CONTEXT_CHARS, MASK, SecretScanner, common_words
from fitloom.runtime import local_table

# Common words in source code identifiers.
CODE_VOCABULARY = (
    "get set load save create update delete user client server request response value name file path data config "
    "default manager handler service factory access session cache table index list item type error result test"
).split()

# Variable names, assignment templates and file paths for the generated values.
_SECRET_NAMES = "token api_key apiKey secret client_secret access_token auth_token SECRET_KEY credential".split()
_PASSWORD_NAMES = (
    "password passwd pwd DB_PASSWORD admin_password passphrase smtp_pass secret".split()
)
_DIGEST_NAMES = "commit revision checksum digest hash sha1 sha256 md5 etag integrity id request_id uuid".split()
_OTHER_NAMES = (
    "name class type title href module version label status host Note".split()
)
_QUOTED_ASSIGNMENTS = ('{} = "|"', "{} = '|'", '"{}": "|",')
_ASSIGNMENTS = (*_QUOTED_ASSIGNMENTS, "{}=|", "{} = |", "{}: |")
_SETTINGS_PATHS = (".env", "config/production.yaml", "app/settings.py", "deploy/run.sh")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "package-lock.json",
)
_OTHER_PATHS = ("src/client.js", "crawl/news", "forum", "web", None)
_PLACEHOLDERS = [
    *"YOUR_API_KEY_HERE changeme <your-token> ${SECRET_KEY} example-key-0000".split(),
    "x" * 32,
    "0" * 40,
]
_PLACEHOLDERS += [
    "********",
    "{{ vault_value }}",
    "$API_TOKEN",
    "dummy",
    "placeholder",
    "REPLACE_ME",
    MASK,
]
_REMARKS = (
    "required",
    "string",
    "null",
    "None",
    "true",
    "false",
    "optional",
    "Enter your password",
    "Invalid token",
)

_ALPHANUMERIC = string.ascii_letters + string.digits


def train_default_scanner(documents: DataFrame) -> SecretScanner:
    """Train a scanner on synthetic findings, with CODE_VOCABULARY and the common words of `text` as its dictionary."""
    dictionary = sorted({*CODE_VOCABULARY, *common_words(documents)})
    return SecretScanner.fit(
        generate_synthetic_findings(documents.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], num_rows: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate (candidate, before, after, path, is_secret) rows, 40% of them secrets, with filler text from `words`."""
    generator = _ExampleGenerator(seed, words)
    findings = []
    for i in range(num_rows):
        is_secret = i % 5 < 2
        value, template = generator.secret() if is_secret else generator.look_alike()
        before, after = f"{generator.prose()} {template} {generator.prose()}".split("|")
        likely_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
        path = generator.choice(
            _SETTINGS_PATHS + _SAMPLE_PATHS + 3 * _OTHER_PATHS + likely_paths
        )
        findings.append(
            (value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path, is_secret)
        )
    return local_table(
        spark,
        findings,
        "candidate string, before string, after string, path string, is_secret boolean",
    )


class _ExampleGenerator:
    """Generates (value, context template) pairs, where `|` marks the value's position in the template."""

    def __init__(self, seed: int, words: Sequence[str]) -> None:
        self._random, self._words = Random(seed), words
        self.choice = self._random.choice

    def prose(self) -> str:
        """Generate filler text: random words or, occasionally, an assignment unrelated to the adjacent candidate."""
        words = " ".join(self._random.choices(self._words, k=self.choice((0, 2, 8, 8))))
        assignment = (
            self._assigned(_SECRET_NAMES + _PASSWORD_NAMES).replace(
                "|", self.choice(_PLACEHOLDERS)
            )
            + ";"
        )
        return self.choice((words, words, words, assignment))

    def secret(self) -> tuple[str, str]:
        options = (
            (self._key(), self._assigned(_SECRET_NAMES)),
            (self._digest(), self._assigned(_SECRET_NAMES)),
            (self._key(), self.choice(("Authorization: Bearer |", "|"))),
            (
                self._password(),
                "{}://{}:|@{}.invalid".format(*self._random.choices(self._words, k=3)),
            ),
            (self._password(), self._assigned(_PASSWORD_NAMES)),
            (
                self._passphrase(),
                self.choice(_QUOTED_ASSIGNMENTS).format(self.choice(_PASSWORD_NAMES)),
            ),
            self.choice(
                (
                    self._key_block(),
                    (
                        self._passphrase().replace(" ", ""),
                        self._assigned(_PASSWORD_NAMES),
                    ),
                )
            ),
        )
        return self.choice(options)

    def look_alike(self) -> tuple[str, str]:
        identifier = str(uuid.UUID(int=self._random.getrandbits(128)))
        digest_template = self.choice(
            (self._assigned(_DIGEST_NAMES), f"{self.choice(_DIGEST_NAMES)} |", "|")
        )
        generic_template = self.choice((self._assigned(_OTHER_NAMES), "|"))
        options = (
            (self._digest(), digest_template),
            (self.choice((identifier, self._digest())), digest_template),
            (self._key(), self._assigned(_DIGEST_NAMES)),
            (self._string(string.digits, 10, 13, 16, 19), generic_template),
            (self._name(), generic_template),
            (self._expression(), f"{self.choice(_SECRET_NAMES + _PASSWORD_NAMES)} = |"),
            (
                self.choice(self._words) + self.choice(self._words),
                self._assigned(_OTHER_NAMES),
            ),
            (
                self._string(string.ascii_lowercase, 8, 9, 10, 12, 15),
                self._assigned(self._words),
            ),
            (self.choice(_REMARKS), self._assigned(_SECRET_NAMES + _PASSWORD_NAMES)),
            (self.choice(_PLACEHOLDERS), self._assigned(_SECRET_NAMES)),
            (self.choice(_PLACEHOLDERS), self._assigned(_PASSWORD_NAMES)),
        )
        return self.choice(options)

    def _assigned(self, names: Sequence[str]) -> str:
        return self.choice(_ASSIGNMENTS).format(self.choice(names))

    def _string(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._random.choices(alphabet, k=self.choice(lengths)))

    def _digest(self) -> str:
        return self._string("0123456789abcdef", 32, 40, 64)

    def _key(self) -> str:
        alphabet = self.choice(
            (
                _ALPHANUMERIC,
                _ALPHANUMERIC + "+/",
                string.ascii_uppercase + string.digits,
            )
        )
        return self.choice(("", "", "sk_", "pat-")) + self._string(
            alphabet, 20, 24, 32, 40, 64
        )

    def _password(self) -> str:
        word = self.choice(self._words).title()
        digits = self._string(string.digits, 1, 2, 4)
        alphabet = _ALPHANUMERIC + self.choice(
            ("", "!#$%", "!#$%&()*+,-.:;<=>?@[]^_{}~")
        )
        word_password = (
            self.choice((word, word.lower())) + digits + self._string("!#$%@", 0, 1, 1)
        )
        return self.choice(
            (
                word_password,
                self._string(alphabet, 8, 10, 12, 16),
                self._string(alphabet, 12, 14, 20),
            )
        )

    def _passphrase(self) -> str:
        """Generate a passphrase of random lowercase words, which need not be in the dictionary."""
        words = [
            self._string(string.ascii_lowercase, 3, 4, 5, 6, 7)
            for _ in range(self.choice((2, 3, 4)))
        ]
        return self.choice(("", "", " ", "-")).join(words)

    def _key_block(self) -> tuple[str, str]:
        body = self._string(_ALPHANUMERIC + "+/", 70, 150, 400, 1_600)
        key_type = self.choice(("", "RSA ", "EC ", "OPENSSH "))
        wrapped_body = "\n".join(
            body[start : start + 64] for start in range(0, len(body), 64)
        )
        return (
            wrapped_body,
            f"-----BEGIN {key_type}PRIVATE KEY-----\n|\n-----END {key_type}PRIVATE KEY-----",
        )

    def _expression(self) -> str:
        """Generate an expression that looks up a credential instead of hardcoding it."""
        name = self.choice("._").join(
            self._random.choices(CODE_VOCABULARY, k=self.choice((2, 3)))
        )
        return name + self.choice(("", "()", "(name)", '["API_KEY"]', '("DB_PASS")'))

    def _name(self) -> str:
        parts = [
            self.choice(self.choice((self._words, CODE_VOCABULARY)))
            for _ in range(self.choice((3, 4, 5)))
        ]
        joined = self.choice(
            (
                "".join(map(str.title, parts)),
                *(separator.join(parts) for separator in "_-/"),
            )
        )
        return joined + self._string(string.digits, 0, 1, 2, 4)
