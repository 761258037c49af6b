"""Labelled findings to train the secret classifier with: credentials by their public formats, and strings like them.

All are made up: random characters in the shape of each kind.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Callable

import pandas as pd

HEX, UPPER, ANY = "0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth_token", "client_secret")
#: Words before strings that are no secrets though they look random.
HARMLESS = ("commit", "sha256", "sha1", "md5", "checksum", "digest", "revision", "build", "order", "invoice", "isbn", "id", "ref", "version", "uuid", "image")
PLACEHOLDERS = ("changeme123", "your_token_here1", "xxxxxxxxxxxxxxxx1", "EXAMPLEKEY12345", "password1234", "0000000000000000", "1234567890123456", "abcdefgh12345678", "replace-with-key1", "test_test_test_1")
#: Letters of values that stand where a credential would, without being one.
NO_VALUES = (
    "none", "null", "nil", "true", "false", "string", "str", "int", "text", "required", "optional", "unset", "empty", "missing", "expired", "invalid", "hidden",
    "redacted", "changeme", "password", "secret", "token", "yourpassword", "yourtoken", "yoursecret", "yourtokenhere", "yourapikey", "pass", "user", "example", "xxx", "xxxx", "xxxxxxxx",
)
PATHS = ("src/app/settings.py", ".env", "config/prod.yaml", "notes.txt", "web", "docs/guide.md", "tests/fixtures/keys.json", "examples/demo.py")
ENDINGS = ("ing", "ation", "heit", "keit", "ment", "ción", "eux", "ly", "er", "and")


def _passwords(rng: random.Random, word: Callable[[], str]) -> str:
    """A password as people choose them, or as a generator does."""
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    leet = str.maketrans("aeios", "@3105")
    return rng.choice((
        lambda: word() + pick(string.digits, 1, 4), lambda: word().capitalize() + pick(string.digits, 1, 4) + rng.choice(("", *"!#$*?")),
        lambda: word().capitalize().translate(leet) + pick(string.digits, 0, 4) + pick("!#$%&*?", 0, 2) + pick(string.ascii_lowercase, 0, 3),
        lambda: pick(ANY + "!#$%&*?^~", 6, 24), lambda: pick(ANY, 6, 24), lambda: pick(string.ascii_letters, 8, 40),
    ))()


def _no_passwords(rng: random.Random, word: Callable[[], str]) -> str:
    """What stands after a credential's name without being its value: code, templates, placeholders, small numbers."""
    return rng.choice((
        lambda: rng.choice(NO_VALUES), lambda: rng.choice(NO_VALUES).capitalize(), lambda: f"os.environ[{word().upper()}]", lambda: f"get_{word()}()", lambda: f"self.{word()}",
        lambda: f"{word()}.{word()}({word()})", lambda: f"${{{word().upper()}}}", lambda: f"${word().upper()}", lambda: f"{{{{{word()}}}}}", lambda: f"<{word()}-{word()}>",
        lambda: "*" * rng.randint(3, 12), lambda: str(rng.randint(0, 99999)),
    ))()


def labelled_findings(rows: int = 6000, seed: int = 17) -> pd.DataFrame:
    """(candidate, before, after, path, label): label 1 for secrets, 0 for strings that only look like one."""
    rng = random.Random(seed)
    pick = lambda letters, low, high=None: "".join(rng.choices(letters, k=rng.randint(low, high or low)))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, weights=[8, 1, 3, 4, 12, 2, 2, 6, 7, 1, 1, 4, 2, 7, 8, 2, 1, 6, 6, 9, 3, 1, 2, 1, 2, 1], k=rng.randint(2, 6))) + rng.choice(("", *ENDINGS))
    secrets = (
        lambda: (rng.choice(("AKIA", "ASIA")) + pick(UPPER, 16), ""), lambda: ("ghp_" + pick(ANY, 36), ""), lambda: ("sk_live_" + pick(ANY, 24), ""),
        lambda: ("xoxb-" + pick(string.digits, 12) + "-" + pick(ANY, 24), ""), lambda: ("AIza" + pick(ANY, 35), ""),
        lambda: (pick(HEX, 12, 64), rng.choice(NAMES)), lambda: (pick(ANY + "+/", 12, 48), rng.choice(NAMES)), lambda: (pick(HEX, 12, 40), rng.choice(NAMES)),
    )
    harmless = (
        lambda: (pick(HEX, 40), rng.choice(HARMLESS)), lambda: (pick(HEX, 32, 64), rng.choice(HARMLESS)), lambda: (str(uuid.UUID(int=rng.getrandbits(128))), rng.choice(("", *HARMLESS))),
        lambda: (rng.choice(PLACEHOLDERS), rng.choice(("", *NAMES))), lambda: (word() + rng.choice("-_/") + word() + word() + str(rng.randint(1, 9999)), rng.choice(("", *HARMLESS))),
        lambda: (pick(string.digits, 12, 20), rng.choice(("", *HARMLESS))), lambda: (f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}", ""),
        lambda: ("DE" + pick(string.digits, 20), rng.choice(("iban", "konto", ""))), lambda: (word() + word() + word() + pick(string.digits, 1, 2), ""),
    )
    signs = ("=", " = ", ": ", '="', ' = "', '": "')
    bare, quoted = ("=", " = ", ": ", ":"), ('="', ' = "', ': "', '": "', "='", " = '")
    # by the name and the sign before them, which tell a short password from a word of the text
    in_place = (
        (lambda: (_passwords(rng, word), rng.choice(NAMES), rng.choice(bare + quoted)), lambda: (" ".join(word() for _ in range(rng.randint(1, 5))), rng.choice(NAMES[:4]), rng.choice(quoted)),
         lambda: (_passwords(rng, word), f"{word()}://{word()}", ":")),
        (lambda: (_no_passwords(rng, word), rng.choice(NAMES), rng.choice(bare + quoted)), lambda: (rng.choice((word(), word().capitalize())), rng.choice(NAMES), ": "),
         lambda: (rng.choice(NO_VALUES), f"{word()}://{word()}", ":"), *[lambda: (pick(string.ascii_lowercase, 2, 7) + "".join(pick(string.ascii_lowercase, 1, 7).capitalize() for _ in range(rng.randint(1, 4))), rng.choice(("", *HARMLESS)), " ")] * 2),
    )
    out = []
    for i in range(rows):
        label = i % 2
        if rng.random() < 0.5:
            candidate, name = rng.choice(secrets if label else harmless)()
            sign = rng.choice(signs) if name else " "
        else:
            candidate, name, sign = rng.choice(in_place[1 - label])()
        end = "@" + word() if "://" in name else sign[-1] if sign[-1] in "\"'" else ""
        out.append((candidate, f"{word()} {word()} {name}{sign}", f"{end} {word()} {word()}", rng.choice(PATHS), float(label)))
    return pd.DataFrame(out, columns=["candidate", "before", "after", "path", "label"])
