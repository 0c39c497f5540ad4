"""Synthetic labeled findings to bootstrap the secret detection model until reviewed data exists.

All values are randomly generated in publicly known formats. None is a real credential.
"""

import base64
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.secret_patterns import find_spans
from marquee.workspace import create_local_df

_BASE62 = string.ascii_letters + string.digits
_CONSONANTS = "bcdfghklmnprsttwz"
# API key prefixes used by well-known services.
_KEY_PREFIXES = ["AIza", "ghp_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-"]
# Common words in code identifiers and config keys.
_CODE_WORDS = (
    """account api app archive base buffer build cache client config connection content
    create data default document error factory file get handler http image index input item load
    main manager message module name node order output page parser product read release report
    request response server service session settings source static string table test update user
    util value version view window""".split()
)
_SECRET_NAMES = [
    "auth",
    "credential",
    "key",
    "pass",
    "passphrase",
    "password",
    "pwd",
    "token",
]
_ASSIGNMENT_TEMPLATES = [
    "{}=|",
    "{} = |",
    "{}: |",
    '{} = "|"',
    "{}='|'",
    '"{}": "|",',
    "{} => '|'",
]


def generate_example_findings(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate about `count` labeled rows with `text`, `kind`, `start`, `end` and `is_secret`."""
    schema = "text string, kind string, start long, end long, is_secret boolean"
    return create_local_df(spark, _ExampleGenerator(seed).findings(count), schema)


class _ExampleGenerator(random.Random):
    def findings(self, count: int) -> list[tuple]:
        rows = []
        while len(rows) < count:
            is_secret = self.random() < 0.35
            prefix, value, suffix = self._secret() if is_secret else self._harmless()
            prefix = self._surroundings() + self.choice(" \n") + prefix
            text = (
                prefix
                + value
                + suffix
                + self.choice([" ", "\n", ". "])
                + self._surroundings()
            )
            rows += [
                (text.rstrip(), *span, is_secret)
                for span in find_spans(text)
                if span.start <= len(prefix) + len(value) // 2 < span.end
            ]
        return rows

    def _secret(self) -> tuple[str, str, str]:
        if self.random() < 0.6:
            return self._placed(
                self._key(), self._bare, self._bare, self._named, self._header
            )
        return self._placed(self._password(), self._named, self._named, self._login)

    def _harmless(self) -> tuple[str, str, str]:
        if self.random() < 0.75:
            return self._placed(self._lookalike(), self._bare)
        context_builders = self._named, self._named, self._login, self._header
        return self._placed(self._placeholder(), *context_builders)

    def _placed(self, value: str, *context_builders) -> tuple[str, str, str]:
        prefix, suffix = self.choice(context_builders)().split("|")
        return prefix, value, suffix

    def _bare(self) -> str:
        assignment = self.choice(_ASSIGNMENT_TEMPLATES).format(self._words("_", 1, 2))
        return self.choice(["|", "|", "|", '"|"', "(|)", "|,", assignment])

    def _named(self) -> str:
        name = self.choice(["", self._words("_", 1, 1) + "_"]) + self.choice(
            _SECRET_NAMES
        )
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self._cased(name))

    def _header(self) -> str:
        return self.choice(["Authorization: ", ""]) + self.choice(
            ["Bearer |", "Basic |"]
        )

    def _login(self) -> str:
        scheme = self.choice(["https", "ftp", "mysql", "postgres", "redis"])
        return f"{scheme}://{self._words('_', 1, 2)}:|@{self._words('.', 1, 2)}.example.com"

    def _key(self) -> str:
        key_bytes = self.randbytes(self.randint(15, 64))
        return self.choice(
            [
                self._drawn(_BASE62, 20, 64),
                self._drawn(string.ascii_lowercase + string.digits, 24, 48),
                self.choice(_KEY_PREFIXES) + self._drawn(_BASE62, 20, 48),
                "AKIA" + self._drawn(string.ascii_uppercase + string.digits, 16, 16),
                key_bytes[:32].hex(),
                base64.b64encode(key_bytes).decode(),
                base64.urlsafe_b64encode(key_bytes).decode().rstrip("="),
                base64.b32encode(key_bytes[:30]).decode(),
                ".".join("eyJ" + self._drawn(_BASE62, 16, 60) for _ in range(3)),
            ]
        )

    def _password(self) -> str:
        return self.choice(
            [
                self._drawn(_BASE62 + "!#$%&*?^", 8, 24),
                self._drawn(_BASE62, 8, 20),
                self._drawn("0123456789abcdef", 12, 23),
                self._cased(self._word())
                + self._number(1, 4)
                + self._drawn("!#$%&*?", 0, 2),
            ]
        )

    def _placeholder(self) -> str:
        name = self._words("_", 1, 3)
        return self.choice(
            [
                self.choice(["${%s}", "$%s", "%%%s%%", "<%s>", "[%s]"]) % name.upper(),
                self.choice(
                    ["<your_%s>", "{{%s}}", "{%s}", "get_%s()", "self.%s", "%s"]
                )
                % name,
                self.choice("*xX.#") * self.randint(6, 20),
                self._words(".", 2, 3) + self.choice(["", "(", "["]),
                self._cased(self._word()),
                "[REDACTED]",
            ]
        )

    def _lookalike(self) -> str:
        version = ".".join(self._number(1, 2) for _ in range(3))
        date = f"{self.randint(1990, 2035)}-{self.randint(1, 12):02}-{self.randint(1, 28):02}"
        return self.choice(
            [
                self._number(16, 22),
                self.choice(".-/").join(
                    self._number(2, 5) for _ in range(self.randint(4, 6))
                ),
                str(uuid.UUID(int=self.getrandbits(128), version=4)),
                f"{self._words('-', 1, 3)}-{version}{self.choice(['', '.tar.gz', '-x86_64'])}",
                f"{self._words('_', 1, 2)}_{date}{self.choice(['', '.csv', 'T08'])}",
                f"/{self._words('/', 2, 5)}/{self._number(1, 8)}{self.choice(['', '.html'])}",
                f"//{self._word()}.example.org/{self._word()}/{self._number(1, 6)}",
                f"{self._word()}{self._number(1, 2)}.{self._word()}.{self.choice(['com', 'net'])}",
                self._words(" ", 3, 6).title().replace(" ", "") + self._number(0, 2),
                self._words(".", 1, 3)
                + self._words(" ", 2, 4).title().replace(" ", ""),
                self._cased(self._words("_", 3, 5)) + self._number(0, 3),
                self._cased(self._word() + self._word() + self._word())
                + self._number(0, 4),
                self.choice("-./").join(self._cased(self._word()) for _ in range(3)),
            ]
        )

    def _surroundings(self) -> str:
        words = [
            self._cased(self._word("aeiouéö"))
            + self.choice(["", "", "", "", ",", ".", "!!", " |"])
            for _ in range(self.choice([0, 1, 6, 6, 6]))
        ]
        return " ".join(words)

    def _word(self, vowels: str = "aeiou") -> str:
        if self.random() < 0.3:
            return self.choice(_CODE_WORDS)
        syllables = range(self.randint(1, 4))
        return "".join(
            self._drawn(_CONSONANTS, 0, 2) + self.choice(vowels) for _ in syllables
        )

    def _words(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self.sample(_CODE_WORDS, self.randint(min_words, max_words))
        )

    def _cased(self, word: str) -> str:
        return self.choice([word, word, word.capitalize(), word.upper()])

    def _number(self, min_digits: int, max_digits: int) -> str:
        return self._drawn(string.digits, min_digits, max_digits)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
