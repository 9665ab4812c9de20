"""Synthetic labelled findings to bootstrap a secret model until reviewed findings are available.

All values are generated by rule; none was ever a real credential. Each case pairs value kinds with
context kinds. The same value kind can be a secret in one case and harmless in another (e.g. 40 hex
digits after ``token =`` versus after ``commit``), so the random forest must use both signals.
"""

import json
from itertools import product
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from panelkit.llm.secret_features import CONTEXT_CHARS, DICTIONARY_WORDS

# Variable names for credentials, for public digests and ids, and for other settings.
CREDENTIAL_NAMES = """
    access_key access_token api_key apiKey apikey auth auth_token aws_secret_access_key
    client_secret credentials db_password key pass passphrase passwd password private_key pwd
    secret secret_key token
""".split()
DIGEST_NAMES = """
    checksum commit digest etag fingerprint hash id integrity md5 order_number request_id revision
    serial sha1 sha256 trace_id uuid
""".split()
SETTING_NAMES = (
    "author class color date file host language name note region title type".split()
)
OPTION_NAMES = "api-key client-secret db-password pass password secret token".split()

# Key names that only resemble credentials, and query parameters that identify a public page.
KEY_NAMES = (
    "cache foreign group lookup partition primary row shortcut sort unique".split()
)
LINK_PARAMETERS = "article doc id list p page ref si source utm_campaign v".split()
ACRONYMS = "AES API CBC DB EC2 H264 HTTP2 ID IO IPV6 JSON MD5 PKCS12 S3 SQL SSL UTF8 XML".split()

PLACEHOLDERS = """
    ******** <REDACTED> <your-token> YOUR_API_KEY_HERE changeme example password replace_me
    xxxxxxxx xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000000000000000
""".split()
LIVE_PATHS = """
    .env README.md app/settings.py config/production.yaml crawl deploy/values.json forum/thread
    lib/client.js notes.txt package-lock.json scripts/release.sh src src/main.go web wiki
""".split()
TEST_PATHS = """
    docs/tutorial.md examples/demo.yaml fixtures/users.json mocks/server.js spec/login_spec.rb
    test/data.txt tests/test_login.py
""".split()
SMALL_WORDS = "and for in is of the to with".split()
SYLLABLES = "an ber ch de ein en er ge he in ing la ment on ou que re sch st ta th tion ung".split()

# Each case is (is_secret, value kinds, context kinds, path kind).
EXAMPLE_CASES = (
    (
        True,
        "hex mixed base64 uuid password password issued",
        "credential credential",
        "any",
    ),
    (True, "hex mixed password password", "option tag", "any"),
    (True, "weak", "credential credential url option tag", "live"),
    (True, "passphrase", "password password", "live"),
    (True, "mixed password", "url", "any"),
    (True, "hex mixed issued", "bearer signed_link", "any"),
    (True, "issued issued issued mixed key_block", "prose setting", "any"),
    (False, "hex hex mixed base64 uuid number", "digest", "any"),
    (False, "hex uuid number identifier file shouted", "prose prose setting", "any"),
    (
        False,
        "class_name class_name constant constant release",
        "prose prose setting",
        "any",
    ),
    (
        False,
        "placeholder variable identifier word",
        "credential credential setting",
        "any",
    ),
    (False, "placeholder variable word", "url bearer option tag", "any"),
    (False, "identifier identifier column column constant", "key_name", "any"),
    (False, "message", "password password", "any"),
    (False, "page_id page_id mixed hex", "link", "any"),
    (False, "page_path", "host host host", "any"),
    (False, "weak", "credential credential url", "test"),
    (False, "word word date weak release", "setting setting_tag", "any"),
)

_ASSIGNMENT_SEPARATORS = [' = "', "='", "=", ": ", '": "', "' => '"]
_HEX = digits + "abcdef"
_MIXED = digits + ascii_letters


def generate_synthetic_findings(
    spark: SparkSession, samples_per_kind: int = 40, seed: int = 0
) -> DataFrame:
    """Generate deterministic rows of ``path``, ``before``, ``candidate``, ``after``, ``is_secret``."""
    generator = _ExampleGenerator(seed)
    paths = {
        "any": ["", *LIVE_PATHS, *TEST_PATHS],
        "live": LIVE_PATHS,
        "test": TEST_PATHS,
    }
    findings = [
        {
            "path": generator.choice(paths[path_kind]),
            "before": generator.before(context_kind)[-CONTEXT_CHARS:],
            "candidate": generator.value(value_kind),
            "after": "@db.example.org" if context_kind == "url" else generator.prose(),
            "is_secret": is_secret,
        }
        for is_secret, value_kinds, context_kinds, path_kind in EXAMPLE_CASES
        for value_kind, context_kind, _ in product(
            value_kinds.split(), context_kinds.split(), range(samples_per_kind)
        )
    ]
    fields = "path: string, before: string, candidate: string, after: string, is_secret: boolean"
    parsed = from_json(lit(json.dumps(findings)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


class _ExampleGenerator(Random):
    """Random generator for synthetic candidate values and their surrounding context."""

    def value(self, kind: str) -> str:
        """Generate a candidate for one of the value kinds in ``EXAMPLE_CASES``."""
        words = self.sample(DICTIONARY_WORDS, 3)
        pseudoword = self.run(SYLLABLES, 3, 6)
        match kind:
            case "hex":
                digest = self.run(_HEX, self.choice([24, 32, 40, 64]))
                variants = [digest, digest, digest.upper()]
            case "mixed":
                variants = [self.run(_MIXED, 20, 50)]
            case "base64":
                variants = [self.run(_MIXED + "+/", 22, 88) + "="]
            case "uuid":
                variants = ["-".join(self.run(_HEX, n) for n in (8, 4, 4, 4, 12))]
            case "password":
                variants = [self.run(_MIXED + digits + "!#$%&*+?@^", 8, 22)]
            case "weak":
                suffix = self.run(digits, 2, 4) + self.choice(["", "!", "#"])
                variants = [words[0] + suffix, pseudoword.title() + suffix]
            case "issued":
                variants = self._issued_tokens()
            case "key_block":
                body = self.run(_MIXED + "+/", 64, 400)
                variants = [
                    f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
                ]
            case "number":
                variants = [self.run(digits, 6, 24)]
            case "date":
                variants = [
                    self.choice("-.:").join(self.run(digits, n) for n in (4, 2, 2))
                ]
            case "word":
                variants = [words[0] + words[1], pseudoword, pseudoword.title() + "."]
            case "shouted":
                variants = [self.run(SYLLABLES, 7, 12).upper()]
            case "identifier":
                joined = self.choice("_-").join(words)
                camel_case = words[0] + words[1].title() + pseudoword.title()
                variants = [
                    joined,
                    joined.upper(),
                    camel_case,
                    f"{pseudoword}_{words[0]}_{self.run(digits, 2)}",
                ]
            case "column":
                variants = [f"{pseudoword}_{words[0]}{self.run(digits, 0, 2)}"]
            case "class_name":
                parts = [
                    self.choice(ACRONYMS),
                    pseudoword.title(),
                    *map(str.title, words),
                ]
                variants = ["".join(self.sample(parts, 4))]
            case "constant":
                parts = [
                    *self.sample(ACRONYMS, 4),
                    *map(str.upper, words),
                    self.run(digits, 1, 4),
                ]
                variants = [
                    self.choice("__-").join(self.sample(parts, self.randint(3, 8)))
                ]
            case "release":
                version = ".".join(self.run(digits, 1, 2) for _ in range(3))
                build = self.choice(ACRONYMS).lower()
                variants = [
                    f"{version}-{pseudoword}",
                    f"{pseudoword}-{build}-{version[0]}",
                ]
            case "passphrase":
                variants = [
                    " ".join(
                        self.run(SYLLABLES, 2, 4) for _ in range(self.randint(3, 6))
                    )
                ]
                variants.append(f"{variants[0]} {self.run(digits, 1, 4)}")
            case "message":
                subject = self.choice(["password", "secret", "your password"])
                variants = [f"{words[0].title()} {self.choice(SMALL_WORDS)} {subject}"]
                variants.append(
                    f"{subject.capitalize()} {self.choice(SMALL_WORDS)} {pseudoword}."
                )
            case "page_id":
                variants = [self.run(_MIXED + "_-", 8, 22)]
            case "page_path":
                page_id = self.value(self.choice(["page_id", "mixed", "hex", "number"]))
                variants = [
                    f"com/{words[0]}/{page_id}",
                    f"org/{pseudoword}/{words[0]}/{page_id}/{words[1]}",
                ]
            case "file":
                variants = [
                    "/".join(
                        [
                            words[0],
                            pseudoword,
                            words[1],
                            self.run(digits, 1, 4),
                            words[2],
                        ]
                    )
                ]
            case "variable":
                name = "_".join(words[:2])
                variants = [
                    f"${{{name.upper()}}}",
                    f"<{name}>",
                    f"{pseudoword}.{name}()",
                    f"env[{name}]",
                ]
            case _:
                variants = PLACEHOLDERS
        return self.choice(variants)

    def before(self, context_kind: str) -> str:
        """Generate the text preceding a candidate for a context kind in ``EXAMPLE_CASES``."""
        host = (
            f"https://{self.choice(['www', 'docs', 'api'])}.{self.run(SYLLABLES, 3)}."
        )
        page_url = f"{host}com/{self.choice(DICTIONARY_WORDS)}?"
        names, separators = {
            "password": (
                ["db_password", "passphrase", "password", "secret"],
                [' = "', '": "'],
            ),
            "option": (
                [f"--{name}" for name in OPTION_NAMES] + ["password is"],
                [" ", " '"],
            ),
            "tag": ([f"<{name}" for name in CREDENTIAL_NAMES], [">"]),
            "setting_tag": ([f"<{name}" for name in SETTING_NAMES], [">"]),
            "key_name": (
                [f"{name}{self.choice(' _')}key" for name in KEY_NAMES],
                _ASSIGNMENT_SEPARATORS,
            ),
            "signed_link": ([page_url + name for name in CREDENTIAL_NAMES], ["="]),
            "link": ([page_url + name for name in LINK_PARAMETERS], ["="]),
            "host": ([host], [""]),
            "credential": (CREDENTIAL_NAMES, _ASSIGNMENT_SEPARATORS),
            "digest": (DIGEST_NAMES, [*_ASSIGNMENT_SEPARATORS, " ", " "]),
            "setting": (
                [self.choice(SETTING_NAMES), self.run(SYLLABLES, 3)],
                _ASSIGNMENT_SEPARATORS,
            ),
            "bearer": (["Authorization: Bearer", "Bearer", "Basic"], [" "]),
            "url": (
                ["amqp", "https", "mysql", "postgres"],
                [f"://{self.choice(DICTIONARY_WORDS)}:"],
            ),
            "prose": ([""], [""]),
        }[context_kind]
        name = self.choice(names)
        return (
            self.prose()
            + self.choice([name, name, name.upper()])
            + self.choice(separators)
        )

    def prose(self) -> str:
        """Generate up to three filler words that carry no signal about a candidate."""
        words = [
            self.choice(SMALL_WORDS),
            self.run(SYLLABLES, 3),
            self.run(SYLLABLES, 4),
        ]
        return " ".join(["", *self.sample(words, self.randint(0, 3)), ""])

    def run(
        self, alphabet: str | list[str], min_count: int, max_count: int | None = None
    ) -> str:
        """Concatenate ``min_count`` to ``max_count`` random elements of ``alphabet``."""
        return "".join(
            self.choices(alphabet, k=self.randint(min_count, max_count or min_count))
        )

    def _issued_tokens(self) -> list[str]:
        """Generate one fake token in the published format of each of several well-known providers."""
        return [
            "AKIA" + self.run(ascii_uppercase + "234567", 16),
            "AIza" + self.run(_MIXED + "_-", 35),
            "ghp_" + self.run(_MIXED, 36),
            "sk-" + self.run(_MIXED, 48),
            "sk_live_" + self.run(_MIXED, 24),
            f"xoxb-{self.run(digits, 12)}-{self.run(_MIXED, 24)}",
            f"eyJ{self.run(_MIXED, 33)}.eyJ{self.run(_MIXED + '_-', 90)}",
        ]
