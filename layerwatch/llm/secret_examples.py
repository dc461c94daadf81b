"""Synthetic labelled findings to bootstrap the secret scanner until a team has triaged findings of its own.

Real credentials cannot be shipped, so the examples are generated: keys in common formats, human-style passwords and
typical false positives, each embedded in the context where it usually appears. High entropy alone does not indicate
a secret: public ids, serial numbers and public keys are random too.
"""

import random
import string
import textwrap
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from layerwatch.llm.secret_scan import (
    BENIGN_WORDS,
    KEY_PREFIXES,
    PLACEHOLDER_WORDS,
    SecretModel,
    find_candidates,
    find_frequent_words,
    train_secret_model,
)

# Common words in identifiers and placeholders, which may be missing from a prose corpus.
CODE_WORDS = frozenset(
    "access api base build cache change client config data default env example factory file get "
    "handler here index insert key list load main manager name password path read replace request "
    "secret server service set test token user util value your".split()
)

_SECRET_NAMES = "api_key apiKey access_token AUTH_TOKEN client_secret password DB_PASS SECRET_KEY token".split()
_PASSWORD_NAMES = "password Password passwd DB_PASS ADMIN_PASSWORD smtp_password userPassword pwd".split()
_BENIGN_NAMES = "checksum commit digest etag hash integrity md5 request_id revision sha1 sha256 uuid".split()
_ID_NAMES = _BENIGN_NAMES + "account build code item model name slug ticket".split()
_SECRET_FILES = [
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "app/settings.py",
    "home/credentials",
]
_BENIGN_FILES = [
    "README.md",
    "docs/setup.md",
    "tests/fixtures/data.json",
    "package-lock.json",
    "examples/client.py",
]
_OTHER_FILES = ["", "web", "crawl/page.html", "src/main.py", "notes.txt", "forum"]
_ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{}={}",
    '"{}": "{}",',
    "{}: {}",
    "{} = '{}';",
    "export {}={}",
]
_HEX = string.hexdigits[:16]
_ALPHANUMERIC = string.ascii_letters + string.digits
_CAPITALS = string.ascii_uppercase + string.digits
_BASE_64 = _ALPHANUMERIC + "+/"


def train_baseline_model(docs: DataFrame) -> SecretModel:
    """Train a model on :func:`generate_synthetic_findings`, using the corpus's frequent words as its dictionary."""
    dictionary = find_frequent_words(docs) | CODE_WORDS
    return train_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Iterable[str], count: int = 9000, seed: int = 1
) -> DataFrame:
    """Generate about ``count`` findings, half of them secrets, with identifiers and context built from ``words``."""
    generator = _ExampleGenerator(sorted(words), seed)
    findings = []
    for index in range(count):
        is_secret = index % 2 == 0
        value, line = generator.secret() if is_secret else generator.look_alike()
        path = generator.choice(
            _OTHER_FILES * 4
            + (_SECRET_FILES if is_secret else _BENIGN_FILES)
            + generator.any_files
        )
        findings += [
            {
                "value": candidate.value,
                "before": candidate.before,
                "after": candidate.after,
                "path": path,
                "is_secret": is_secret,
            }
            for candidate in find_candidates(
                f"{generator.prose()} {line} {generator.prose()}"
            )
            if candidate.value in value or value in candidate.value
        ]
    return spark.createDataFrame(pa.Table.from_pylist(findings))


class _ExampleGenerator(random.Random):
    """Generates random ``(value, line)`` examples, where the line contains the value."""

    any_files = _SECRET_FILES + _BENIGN_FILES

    def __init__(self, words: Sequence[str], seed: int) -> None:
        super().__init__(seed)
        self._vocabularies = [words, words, sorted(CODE_WORDS)]

    def prose(self) -> str:
        """Generate a few filler words, occasionally using keywords so that the model cannot rely on those alone."""
        words = (
            self._vocabularies[0]
            if self.random() < 0.9
            else sorted(BENIGN_WORDS | CODE_WORDS)
        )
        return " ".join(self.choices(words, k=self.randint(0, 5)))

    def secret(self) -> tuple[str, str]:
        vendor_key = self.choice(
            [
                "AKIA" + self._drawn(string.ascii_uppercase + "234567", 16),
                "ghp_" + self._drawn(_ALPHANUMERIC, 36),
                "sk_live_" + self._drawn(_ALPHANUMERIC, 24),
                "AIza" + self._drawn(_ALPHANUMERIC + "_-", 35),
                f"xoxb-{self._drawn(string.digits, 12)}-{self._drawn(_ALPHANUMERIC, 24)}",
                "eyJ"
                + ".".join(
                    self._drawn(_ALPHANUMERIC + "_-", self.randint(30, 60))
                    for _ in range(3)
                ),
                self.choice(KEY_PREFIXES) + self._token(20, 60),
            ]
        )
        password = self.choice(
            [
                self._drawn(_ALPHANUMERIC + "!#$%&*", self.randint(8, 24)),
                *[self._chosen()] * 2,
            ]
        )
        hyphenated_token = self.choice(
            [
                self._uuid(),
                "-".join(textwrap.wrap(self._token(16, 32), self.randint(4, 8))),
            ]
        )
        generic_tokens = [
            self._digest(),
            self._digest(),
            self._drawn(_BASE_64, 40),
            self._token(16, 48),
        ]
        token = self.choice([vendor_key, hyphenated_token, *generic_tokens])
        private_key = self._key_lines()
        cases = [
            (vendor_key, vendor_key),
            (token, self._assigned(_SECRET_NAMES, token)),
            (password, self._assigned(_PASSWORD_NAMES * 3 + _SECRET_NAMES, password)),
            (
                token,
                self.choice(["Authorization: Bearer ", f"{self._address()}?token="])
                + token,
            ),
            (password, self._login(password)),
            (
                private_key,
                f"-----BEGIN PRIVATE KEY-----\n{private_key}\n-----END PRIVATE KEY-----",
            ),
        ]
        return self.choices(cases, [7, 8, 7, 2, 3, 1])[0]

    def look_alike(self) -> tuple[str, str]:
        parts = self.choices(self.choice(self._vocabularies), k=self.randint(2, 5))
        number = self.randint(0, 2030)
        identifier = self.choice(
            [
                parts[0]
                + "".join(part.title() for part in parts[1:])
                + self.choice(["", str(number)]),
                "_".join(parts).upper(),
                self.choice("_-/").join([*parts, str(number)]),
                f"{''.join(parts)}{number}",
            ]
        )
        serial = self.choice(
            [self._drawn(string.digits, self.randint(16, 24)), self._uuid()]
        )
        digest = self.choice([self._digest(), self._digest(), serial])
        integrity_hash = f"sha512-{self._drawn(_ALPHANUMERIC + '+/', 86)}=="
        image_data = self._drawn(_BASE_64, self.randint(200, 2000))
        certificate = self._key_lines()
        public_id = self._token(11, 48)
        public_key = "AAAA" + self._drawn(_BASE_64, self.choice([64, 136, 368, 540]))
        url_template = self._address() + self.choice(
            ["/{}", "/{}/view", "/d/{}", "?v={}", "?id={}&page=2"]
        )
        keyword = self.choice([str.lower, str.upper])(
            self.choice(sorted(PLACEHOLDER_WORDS))
        )
        placeholder = self.choice(
            [
                self.choice("xX*0.") * self.randint(6, 40),
                self.choice(["AKIA", "ghp_", "sk_live_"])
                + self.choice("xX0") * self.randint(16, 36),
                self.choice([string.ascii_lowercase, _HEX * 2, string.digits * 3])[
                    : self.randint(8, 26)
                ],
                self.choice(["${%s}", "<%s>", "{{%s}}", "env.get(%s)", "%s", "self.%s"])
                % "_".join(parts),
                self.choice(
                    [
                        "_".join(parts),
                        ".".join(parts),
                        parts[0] + self.choice(["Password", "Token", "Key"]),
                    ]
                ),
                self.choice(
                    [
                        keyword,
                        keyword,
                        f"{keyword}_{parts[0]}",
                        f"{keyword}{number}",
                        "YOUR_API_KEY_HERE",
                    ]
                ),
            ]
        )
        cases = [
            (
                identifier,
                self.choice(
                    [
                        identifier,
                        identifier,
                        f"https://example.com/{parts[0]}/{identifier}",
                    ]
                ),
            ),
            (image_data, f'<img src="data:image/png;base64,{image_data}">'),
            (serial, serial),
            (digest, self.choice([digest, f"{self.choice(_BENIGN_NAMES)} {digest}"])),
            (digest, self._assigned(_BENIGN_NAMES, digest)),
            (integrity_hash, self._assigned(_BENIGN_NAMES, integrity_hash)),
            (placeholder, self._assigned(_SECRET_NAMES, placeholder)),
            (placeholder, self.choice([placeholder, self._login(placeholder)])),
            (public_id, url_template.replace("{}", public_id)),
            (
                public_id,
                self.choice(
                    [public_id, public_id, self._assigned(_ID_NAMES, public_id)]
                ),
            ),
            (
                public_key,
                f"ssh-{self.choice(['rsa', 'ed25519'])} {public_key} {parts[0]}@{parts[1]}",
            ),
            (
                certificate,
                f"-----BEGIN CERTIFICATE-----\n{certificate}\n-----END CERTIFICATE-----",
            ),
            (
                parts[0],
                f"{self.choice(['key', 'password', 'secret', 'token'])}: {parts[0]}",
            ),
        ]
        return self.choices(cases, [6, 0.5, 2, 3, 3, 1, 7, 2, 5, 6, 1, 0.3, 2])[0]

    def _chosen(self) -> str:
        """Generate a human-style password: one or two real or made-up words, a number and optional symbols."""
        syllables = (
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )
        words = self.sample(
            ["".join(syllables), self.choice(self._vocabularies[0])], self.randint(1, 2)
        )
        number = self.choice(
            [
                self.randint(0, 99),
                self.randint(1950, 2030),
                self.randint(100, 99_999),
                123,
            ]
        )
        stem = self.choice(["", "", "", "_", "-"]).join(
            map(self.choice([str.lower, str.title]), words)
        )
        return f"{stem}{self.choice(['', '', '', '#', '_'])}{number}{self.choice(['', '', '!', '$', '?'])}"

    def _login(self, password: str) -> str:
        scheme = self.choice(["postgres", "mysql", "redis", "https"])
        user = self.choice(["admin", "root", "user", "app"])
        return f"{scheme}://{user}:{password}@{self.choice(['localhost', 'db.example.com', '10.0.0.7'])}/main"

    def _address(self) -> str:
        host, *path_parts = self.choices(self._vocabularies[0], k=self.randint(1, 3))
        return "/".join(
            [
                f"https://{self.choice(['', 'www.'])}{host}.{self.choice(['com', 'org', 'io'])}",
                *path_parts,
            ]
        )

    def _token(self, min_length: int, max_length: int) -> str:
        alphabets = [
            _ALPHANUMERIC,
            _ALPHANUMERIC + "_-",
            _CAPITALS,
            _CAPITALS + string.digits * 6,
            _CAPITALS.lower(),
        ]
        return self._drawn(self.choice(alphabets), self.randint(min_length, max_length))

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def _key_lines(self) -> str:
        return "\n".join(self._drawn(_BASE_64, 64) for _ in range(self.randint(1, 12)))

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _digest(self) -> str:
        return self._drawn(
            self.choice([_HEX, _HEX, _HEX.upper()]), self.choice([32, 40, 64])
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(names), value)
