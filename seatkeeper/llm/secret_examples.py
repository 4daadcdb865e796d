"""Training examples for the secret tagger: synthetic credentials and hard negatives in real text.

A corpus has no labels for the secrets that patterns miss, so those examples are generated. All
values are random and none is a real credential.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

# A labelled text as a list of (segment, is_secret) pairs.
Example = list[tuple[str, bool]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# Publicly documented token prefixes of common services.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
)

_SECRET_NAMES = """
    password passwd pwd pass passphrase secret client_secret token auth_token api_key apikey
    access_key private_key credential auth
""".split()
_NON_SECRET_NAMES = (
    "name host port user mode level path title id version color timeout region".split()
)
_NON_SECRET_VALUES = (
    "true false none null default localhost production required utf-8 en_US".split()
)
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '"'),
)
_WORD_PARTS = (
    "get set read user name value list item file data base index server handler".split()
)
_HARD_NEGATIVE_PHRASES = (
    "the password is required",
    "keep it secret from everyone",
    "a token of thanks",
    "reset your password today",
    "the key is patience",
    "Bearer of good news",
)


def generate_synthetic_examples(
    contexts: Sequence[Example], count: int, seed: int
) -> Iterator[Example]:
    """Yield corpus excerpts with an injected secret or hard negative, and small config files."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        if not contexts or generator.random() < 0.2:
            lines = (generator.anything() for _ in range(generator.randint(1, 4)))
            yield [segment for line in lines for segment in (*line, ("\n", False))]
        else:
            (first_segment, _), *rest = generator.choice(contexts)
            offset = (
                first_segment.rfind(" ", 0, generator.randint(0, len(first_segment)))
                + 1
            )
            before = first_segment[:offset]
            after = generator.choice((" ", " ", ". ", "\n")) + first_segment[offset:]
            yield [(before, False), *generator.anything(), (after, False), *rest]


class _ExampleGenerator(Random):
    def anything(self) -> Example:
        return self._secret() if self.random() < 0.5 else [(self._look_alike(), False)]

    def _run(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_len, max_len or min_len))
        )

    def _number(self, min_len: int, max_len: int | None = None) -> str:
        return self._run(string.digits, min_len, max_len)

    def _word(self) -> str:
        return self._run(string.ascii_lowercase, 2, self.choice((6, 10, 24)))

    def _assignment(self, names: Sequence[str]) -> tuple[str, str]:
        separator, suffix = self.choice(_ASSIGNMENTS)
        return (
            self.choice((str.lower, str.upper))(self.choice(names)) + separator,
            suffix,
        )

    def _secret(self) -> Example:
        value = self._run(
            self.choice((_HEX, _ALPHANUMERIC, _BASE64, _URL_SAFE)), 12, 44
        )
        token = self.choice(
            (
                self.choice(_PREFIXES) + self._run(_ALPHANUMERIC, 20, 48),
                self.choice(("AKIA", "ASIA")) + self._run(_BASE32, 16),
                "eyJ" + ".".join(self._run(_URL_SAFE, 17, 60) for _ in range(3)),
            )
        )
        key_lines = "\n".join(self._run(_BASE64, 64) for _ in range(self.randint(2, 4)))
        prefix, suffix = self._assignment(_SECRET_NAMES)
        before, secret, after = self.choice(
            (
                (prefix, value, suffix),
                (prefix, self.choice((value, token)), suffix),
                ("", token, ""),
                ("", self.choice((token, self._run(_HEX, 32, 64))), ""),
                ("Authorization: Bearer ", self.choice((value, token)), ""),
                (
                    f"the {self.choice(_SECRET_NAMES)} is ",
                    self._run(_ALPHANUMERIC, 10, 24),
                    "",
                ),
                (
                    f"postgres://{self._word()}:",
                    self._run(_ALPHANUMERIC, 10, 24),
                    "@db.example",
                ),
                (
                    "-----BEGIN PRIVATE KEY-----\n",
                    key_lines,
                    "\n-----END PRIVATE KEY-----",
                ),
            )
        )
        return [(before, False), (secret, True), (after, False)]

    def _look_alike(self) -> str:
        word, number = self._word, self._number
        first, *rest = self.choices(_WORD_PARTS, k=self.randint(2, 5))
        non_secret = self.choice(
            (word(), number(1, 6), self.choice(_NON_SECRET_VALUES))
        )
        return self.choice(
            (
                f"{word()}.{number(1, 3)}@{self.choice((word(), 'mail'))}{number(1)}.example.com",
                ".".join(number(1, 3) for _ in range(self.randint(2, 4))),
                f"+{number(1, 2)} ({number(3)}) {number(3)}-{number(4)}",
                f"{number(4)}-{number(2)}-{number(2)}T{number(2)}:{number(2)}:{number(2)}Z",
                self.choice((" ", "-", "")).join(number(4) for _ in range(4)),
                f"https://{word()}.example.org/{word()}/{number(2, 6)}?{word()}={non_secret}",
                "-".join(self._run(_HEX, length) for length in (8, 4, 4, 4, 12)),
                first + "".join(map(str.title, rest)) + number(0, 2),
                self.choice("_-./").join((first, *rest)),
                f"{word().upper()}-{word().title()}: {word().title()}-{number(1)}.{number(1)}",
                self.choice((str.upper, str.title))(word() + word())
                + self._run("!#$%&*", 0, 3),
                non_secret.join(self._assignment(_NON_SECRET_NAMES)),
                non_secret.join(self._assignment([word()])),
                self.choice(("none", "true", "", "***")).join(
                    self._assignment(_SECRET_NAMES)
                ),
                self.choice(_HARD_NEGATIVE_PHRASES),
            )
        )
