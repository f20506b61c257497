"""Small labelled datasets to bootstrap the personal-data tagger and the secret scanner until a team has its own.

All names, numbers and credentials are synthetic, generated from templates with a seeded random generator. Extend or
replace these datasets with reviewed examples from your own corpus.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from lapsekit.llm.personal_data import CUES
from lapsekit.llm.secret_candidates import DICTIONARY, candidates
from lapsekit.session import create_local_dataframe

HEX = "0123456789abcdef"
BASE36 = string.ascii_uppercase + string.digits
BASE62 = string.ascii_letters + string.digits

# Placeholders: # digit, ^ uppercase letter, N capitalized word, w lowercase word, S street type, H hexadecimal id.
# Maps each kind of personal data to its templates and the prefixes that may directly precede the value.
PERSONAL_DATA_TEMPLATES = {
    "person": (
        ("N N", "N N", "N", "N ^. N", "N N-N"),
        ("Mr. ", "Mrs. ", "Dr. ", "Ms ", "Frau ", "Dear ", "Name: "),
    ),
    "address": (
        ("# N S", "## N S", "### N S", "#### N N S", "## N N S"),
        ("", "", "at "),
    ),
    "telephone": (
        ("(###) ###-####", "###-###-####", "###.###.####", "#-###-###-####"),
        ("", "", "call ", "Tel: "),
    ),
    "identity": (("###-##-####",), ("", "SSN ", "ssn: ")),
    "account": (
        ("#" * 16, "####-####-####-####", "#### #### #### ####", "^^" + "#" * 20),
        ("", "", "", "card "),
    ),
    "mailbox": (
        ("w at w dot w", "w.w at w dot w", "w [at] w [dot] w", "w(at)w.w"),
        ("",),
    ),
}
NON_PERSONAL_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#.#",
        "#.#.#",
        "##.##",
        "#,###",
        "##%",
        "$##.##",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "####-####",
        "(####)",
        "## N ####",
        "N ##, ####",
        "#### ####",
    ),
    *(
        "N N",
        "N N N",
        "N N N N",
        "N N, N #.#.",
        "^^ ^^-^^ #.#.",
        "^^^ N N",
        "^^^^ ^^^ ^^^^^",
        "N: N",
        "## N N",
        "^.",
    ),
    *(
        'w_w = "H"',
        "H",
        "w://w.w/w",
        "w.w",
        "w-w",
        "w's",
        "(w)",
        "[w]",
        "w | w | w",
        "w*** w&&&",
        "w$$$ w.%%% N",
    ),
    *(
        "at w",
        "at w w w",
        "at w.w",
        "at N N",
        "at at",
        "dot w",
        "name w",
        "call w",
        "road w",
        "card w",
        "dear w",
    ),
    *(
        "order ##########",
        "invoice ####-######",
        "isbn ###-#-##-######-#",
        "serial " + "#" * 16,
        "#" * 13,
    ),
)
SENSITIVE_PATHS = (".env", "config/settings.py", "deploy/prod.yaml", "secrets.json")
BENIGN_PATHS = (
    "docs/readme.md",
    "tests/fixtures/data.json",
    "package-lock.json",
    "dist/app.min.js",
)
NEUTRAL_PATHS = ("", "", "src/main.py", "notes.txt", "crawl", "forum/thread")


class _ExampleGenerator(Random):
    def text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprstv") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def filled(self, template: str) -> str:
        generators = {
            "#": lambda: self.choice(string.digits),
            "^": lambda: self.choice(string.ascii_uppercase),
            "N": lambda: self.word().capitalize(),
            "w": self.word,
            "S": lambda: self.choice(CUES["street"].split()).capitalize(),
            "H": lambda: self.text(HEX, self.choice((8, 32, 40))),
        }
        return "".join(
            generators[char]() if char in generators else char for char in template
        )

    def prose(self, max_words: int) -> str:
        templates = self.choices(
            ("w", "w,", "w. N", "at", "w***", "|"),
            (24, 3, 3, 1, 1, 1),
            k=self.randint(0, max_words),
        )
        return self.filled(" ".join(templates))

    def sentence(self, prefix: str, value: str) -> tuple[str, int]:
        """Return a line of prose containing ``value`` after ``prefix``, and the value's start offset."""
        before = f"{self.prose(5)} {prefix}".lstrip()
        suffix = self.choices(("", ",", ".", "***"), (8, 2, 2, 1))[0]
        return (
            f"{before[:1].upper()}{before[1:]}{value}{suffix} {self.prose(4)}".rstrip(),
            len(before),
        )

    def noise(self) -> str:
        """Generate a noisy line typical of crawled text: all caps, title case, stray letters or a repeated word."""
        templates = self.choices(
            ("w", "w,", "w. N", "^", "^. N", "N. ^. N", "at"),
            (8, 1, 1, 2, 1, 1, 2),
            k=6,
        )
        words = self.filled(" ".join(templates)).split()
        words[2:3] *= self.choice((1, 1, 1, 1, 4, 20))
        suffix = self.choice(("", "", self.text("!?*~#", self.randint(1, 3))))
        return self.choice((str, str.upper, str.title))(
            " ".join(word + suffix for word in words)
        )

    def phrase(self, separator: str) -> str:
        words = self.choices(DICTIONARY, k=self.randint(2, 5))
        return (
            separator.join(words) if separator else "".join(map(str.capitalize, words))
        )

    def assignment(self, value: str) -> str:
        name = self.choice(
            (
                "token",
                "api_key",
                "apiKey",
                "SECRET_KEY",
                "client_secret",
                "password",
                "DB_PASSWORD",
            )
        )
        return self.choice(
            ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}"', "{}='{}'")
        ).format(name, value)

    def random_value(self) -> str:
        return self.text(
            self.choice((HEX, BASE62, BASE62 + "+/")), self.choice((20, 24, 32, 40, 64))
        )

    def secret(self) -> str:
        token = self.choice(
            (
                "AKIA" + self.text(BASE36, 16),
                "ghp_" + self.text(BASE62, 36),
                "glpat-" + self.text(BASE62, 20),
                self.filled("xoxb-###########-") + self.text(BASE62, 24),
                "sk_live_" + self.text(BASE62, 24),
                "AIza" + self.text(BASE62, 35),
                "eyJ" + ".".join(self.text(BASE62, length) for length in (33, 60, 43)),
            )
        )
        password = self.choice(
            (self.text(BASE62 + "!#%&*", self.randint(8, 18)), self.filled("Nw##!"))
        )
        private_key = "\n".join(
            self.text(BASE62 + "+/", 64) for _ in range(self.randint(1, 6))
        )
        weighted_examples = {
            token: 5,
            self.assignment(token): 1,
            self.assignment(self.random_value()): 5,
            self.assignment(password): 2,
            f"Authorization: Bearer {self.random_value()}": 2,
            f"postgres://{self.word()}:{password}@{self.word()}.invalid/db": 1,
            f"-----BEGIN PRIVATE KEY-----\n{private_key}\n-----END PRIVATE KEY-----": 1,
        }
        return self.choices(list(weighted_examples), weighted_examples.values())[0]

    def false_positive(self) -> str:
        masked_value = self.choice("xX*0") * self.randint(8, 36)
        placeholders = (
            self.phrase("_"),
            f"<{self.phrase('-')}>",
            f"${{{self.phrase('_').upper()}}}",
            self.phrase("."),
        )
        prefix = self.choice(
            (
                "commit ",
                "sha256: ",
                "checksum=",
                "etag ",
                "md5 ",
                "request id ",
                "cache_key: ",
            )
        )
        weighted_examples = {
            self.assignment(
                self.choice(
                    (
                        *placeholders,
                        masked_value,
                        self.filled("www"),
                        "changeme",
                        "12345678",
                    )
                )
            ): 6,
            prefix + self.random_value(): 4,
            self.text(HEX, self.choice((32, 40, 64))): 1,
            "-".join(self.text(HEX, length) for length in (8, 4, 4, 4, 12)): 1,
            self.phrase(self.choice(("", "_", "-", "/")))
            + self.filled(self.choice(("#w", "_v#", "-####-##"))): 4,
            self.filled(
                self.choice(("wwwww#", "https://w.invalid/w/####/w-w-w-#####"))
            ): 2,
            self.choice(
                (
                    "AKIA" + "X" * 16,
                    "AKIA" + self.text(BASE36, 9) + "EXAMPLE",
                    "ghp_" + "x" * 36,
                )
            ): 2,
            f"postgres://user:{self.choice(('password', 'secret', masked_value))}@localhost/db": 1,
        }
        return self.choices(list(weighted_examples), weighted_examples.values())[0]


def generate_personal_data_examples(
    spark: SparkSession, num_rows: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans`` rows, cycling through personal data, hard negatives and noise."""
    generator, examples = _ExampleGenerator(seed), []
    for i in range(num_rows):
        if i % 3:
            hard_negative = generator.sentence(
                "", generator.filled(generator.choice(NON_PERSONAL_TEMPLATES))
            )[0]
            examples.append((hard_negative if i % 3 == 1 else generator.noise(), []))
            continue
        kind = generator.choice(("person", "account", *PERSONAL_DATA_TEMPLATES))
        template, prefix = map(generator.choice, PERSONAL_DATA_TEMPLATES[kind])
        value = generator.filled(template)
        text, start = generator.sentence(prefix, value)
        examples.append(
            (text, [{"kind": kind, "start": start, "end": start + len(value)}])
        )
    return create_local_dataframe(
        spark,
        examples,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def generate_labelled_findings(
    spark: SparkSession, num_lines: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``value, path, before, after, is_secret`` rows by running the scanner's rules on synthetic lines.

    Half of the lines contain a secret.
    """
    generator, findings = _ExampleGenerator(seed), []
    for i in range(num_lines):
        is_secret = i % 2 == 0
        value = generator.secret() if is_secret else generator.false_positive()
        likely_paths, unlikely_paths = (
            (SENSITIVE_PATHS, BENIGN_PATHS)
            if is_secret
            else (BENIGN_PATHS, SENSITIVE_PATHS)
        )
        path = generator.choice(
            generator.choices((NEUTRAL_PATHS, likely_paths, unlikely_paths), (6, 3, 1))[
                0
            ]
        )
        text = generator.choice(
            (value, f"{generator.prose(6)} {value} {generator.prose(4)}")
        )
        findings += [
            (match.value, path, match.before, match.after, is_secret)
            for match in candidates(text)
        ]
    schema = "value string, path string, before string, after string, is_secret boolean"
    # Use a single partition so the forest's bootstrap samples are reproducible across clusters.
    return create_local_dataframe(spark, findings, schema).coalesce(1)
