"""Synthetic labelled findings, used as training data until enough reviewed findings exist.

Every value is generated from a hash, and none is a real credential.
"""

from itertools import count
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    initcap,
    inline,
    lit,
    pmod,
    repeat,
    replace,
    sequence,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from reelrank.llm.secret_words import DICTIONARY, BENIGN_NAMES, PLACEHOLDERS

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_KEY_NAMES = "api_key apiKey auth client_secret DB_PASS key password pwd secret token TOKEN".split()


class _HashSampler:
    """Builds independent, deterministic sampling expressions from salted hashes of ``id``."""

    def __init__(self) -> None:
        self._salts = count()

    def below(self, n: int, *hash_cols: Column) -> Column:
        return pmod(xxhash64("id", lit(next(self._salts)), *hash_cols), lit(n)).cast(
            "int"
        )

    def word(self, options: list[str] | tuple[str, ...], *hash_cols: Column) -> Column:
        return split(lit("|".join(options)), r"\|")[
            self.below(len(options), *hash_cols)
        ]

    def either(self, *options: Column) -> Column:
        return elt(self.below(len(options)) + 1, *options)

    def several(
        self, options: list[str] | tuple[str, ...], min_len: int, max_len: int
    ) -> Column:
        indices = sequence(lit(1), min_len + self.below(max_len - min_len + 1))
        return transform(indices, lambda index: self.word(options, index))

    def text(
        self, alphabet: str, min_len: int, max_len: int, prefix: str = ""
    ) -> Column:
        return concat(
            lit(prefix), array_join(self.several(list(alphabet), min_len, max_len), "")
        )


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6_000
) -> DataFrame:
    """Generate ``(before, candidate, after, path, is_secret)`` for secrets and hard negatives.

    The same kinds of random value appear under both labels, so only context distinguishes them.
    """
    sampler = _HashSampler()
    prose = concat(array_join(sampler.several(DICTIONARY, 0, 6), " "), lit(" "))
    assignment = sampler.word(["=", " = ", '="', ' = "', ": ", '": "', "='"])
    key_context = concat(prose, sampler.word(_KEY_NAMES), assignment)
    url_context = concat(prose, sampler.word(["postgres://admin:", "https://deploy:"]))
    auth_context = concat(
        prose, sampler.word(["Bearer ", "Basic ", "the password is ", "API key "])
    )
    benign_context = concat(
        prose, sampler.word(BENIGN_NAMES), sampler.either(assignment, lit(" "))
    )
    any_context = sampler.either(prose, prose, key_context, benign_context)

    hex_digits = sampler.text(_HEX, 16, 64)
    hex_token = sampler.either(
        hex_digits, hex_digits, sampler.text(_HEX, 16, 20), upper(hex_digits)
    )
    opaque_token = sampler.either(
        sampler.text(_ALPHANUMERIC, 20, 64), sampler.text(f"{_ALPHANUMERIC}+/", 24, 88)
    )
    password = sampler.either(
        sampler.text(f"{_ALPHANUMERIC}!#%@", 8, 20),
        sampler.text(ascii_lowercase + digits, 8, 24),
    )
    access_key = sampler.either(
        sampler.text(ascii_uppercase + digits, 16, 16, "AKIA"),
        sampler.text(ascii_uppercase, 16, 16, "AKIA"),
    )
    prefixed_secret = sampler.either(
        access_key,
        access_key,
        concat(
            sampler.word(["ghp_", "glpat-", "AIza", "sk_live_", "sk-", "xoxb-20481-"]),
            opaque_token,
        ),
        concat(sampler.word(["ghp_", "sk_live_", "sk-"]), hex_digits),
        concat_ws(
            ".", sampler.text(_ALPHANUMERIC, 20, 40, "eyJ"), opaque_token, hex_digits
        ),
        sampler.text(f"{_ALPHANUMERIC}+/\n", 100, 400, "-----BEGIN PRIVATE KEY-----\n"),
    )

    phrase = array_join(sampler.several(DICTIONARY, 3, 7), " ")
    identifier = sampler.either(
        replace(phrase, lit(" "), sampler.word(["", "_", "-", "/", "."])),
        replace(initcap(phrase), lit(" ")),
        replace(
            concat(phrase, sampler.text(digits, 1, 6, "/")),
            lit(" "),
            sampler.word([*"/-"]),
        ),
    )
    pronounceable = sampler.text("aaeeeioudhlnrrsstt", 16, 30)
    pseudoword = sampler.either(sampler.text(ascii_lowercase, 16, 30), pronounceable)
    long_word = sampler.either(
        identifier,
        upper(identifier),
        pseudoword,
        initcap(pseudoword),
        upper(pseudoword),
    )
    placeholder_name = concat_ws(
        "_", sampler.word(PLACEHOLDERS), sampler.several(DICTIONARY, 0, 2)
    )
    placeholder = sampler.either(
        placeholder_name,
        concat(lit("<"), placeholder_name, lit(">")),
        concat(lit("${"), upper(identifier), lit("}")),
        concat(identifier, sampler.word(["", "(", "()"])),
        repeat(sampler.word(["x", "X", "*", "0"]), 6 + sampler.below(35)),
        sampler.word([word for word in DICTIONARY if len(word) > 5]),
    )
    uuid = concat_ws("-", *[sampler.text(_HEX, n, n) for n in (8, 4, 4, 4, 12)])
    separator_line = repeat(sampler.word(["-", "_", "+-"]), 16 + sampler.below(60))
    benign_value = sampler.either(
        sampler.text(digits, 16, 24), uuid, hex_token, separator_line
    )

    templates = [
        (True, any_context, prefixed_secret),
        (
            True,
            sampler.either(key_context, key_context, auth_context),
            sampler.either(hex_token, opaque_token),
        ),
        (
            True,
            sampler.either(key_context, url_context),
            sampler.either(password, hex_token),
        ),
        (True, prose, sampler.either(opaque_token, prefixed_secret)),
        (False, benign_context, sampler.either(hex_token, opaque_token, uuid)),
        (False, prose, benign_value),
        (False, sampler.either(prose, prose, prose, auth_context), long_word),
        (False, prose, long_word),
        (False, sampler.either(key_context, key_context, url_context), placeholder),
    ]
    finding = array(
        *[
            struct(
                before.alias("before"),
                value.alias("candidate"),
                lit(label).alias("is_secret"),
            )
            for label, before, value in templates
        ]
    )[sampler.below(len(templates))]
    config_path = sampler.word(
        [".env", "config/production.yml", "deploy/settings.py", "id.pem"]
    )
    benign_path = sampler.word(
        ["README.md", "docs/setup.md", "package-lock.json", "tests/fixtures.py"]
    )
    neutral_path = sampler.word(["", "", "src/main.py", "web", "notes.txt"])
    path_for_label = when(col("is_secret"), config_path).otherwise(benign_path)
    path = sampler.either(
        neutral_path, neutral_path, config_path, benign_path, path_for_label
    )
    after = concat(lit(" "), array_join(sampler.several(DICTIONARY, 0, 5), " "))
    findings = spark.range(n_findings, numPartitions=1).select(
        "id", inline(array(finding))
    )
    return findings.select(
        "before", "candidate", after.alias("after"), path.alias("path"), "is_secret"
    )
