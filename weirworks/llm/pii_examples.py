"""Synthetic annotated sentences for training the PII detector when no annotated corpus is available."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    pmod,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from weirworks.llm.pii_spans import PII_KINDS, luhn_sum

# Templates for PII and hard negatives. # is any digit, % any hexadecimal digit, ~ any letter, and a trailing !
# a Luhn check digit. Some templates appear in both lists, so only the context distinguishes them.
PII_TEMPLATES = {
    "email": (
        "~~~~.~~~~~@~~~~~.com",
        "~~~##@mail.~~~~.org",
        "~~~~ at ~~~~~ dot com",
        "~~~~~[at]~~~~.net",
        "~~~.~~~~ (at) ~~~~~~ (dot) de",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~~~## @ ~~~~~.fr",
    ),
    "ip": (
        "1##.##.#.1##",
        "##.1##.1##.##",
        "2001:%%%:%%%%::%%%",
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "###############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "34############!",
        "4### #### #### ####",
        "################",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
        "0## #### ####",
        "6## ### ###",
        "##########",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#.##.3##.####",
    "#.#.####.#",
    "##:##:##",
    "#:##:##",
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/20##",
    "19##-20##",
    "##",
    "####",
    "######",
    "########",
    "##########",
    "#############",
    "################",
    "978-#-###-#####-#",
    "### ### ###",
    "##.###.###",
    "## ## ## ##",
    "19## 19## 20## 20##",
    "+#.#",
    "+##.##",
    "%%%%########%%%%%%%%",
    "~~##########~~",
    "~~~~~ at ~~~~~~.com",
    "~~~~~~~ at ~~~.~~~~.org",
)

# Text that can precede a value: a cue for its PII kind, a cue for a non-PII number, an email address, or neutral words.
PII_PREFIXES = {
    "email": ("E-mail: ", "Please write to ", "Kontakt: ", "Mon courriel est "),
    "ip": ("Last login from ", "IP ", "The client connected from ", "Dirección: "),
    "card": ("Card number: ", "Paid by Visa ", "Carte bancaire ", "Tarjeta n.º "),
    "phone": ("Call me on ", "Tel. ", "Téléphone : ", "My mobile is "),
}
NEGATIVE_PREFIXES = (
    "Version ",
    "Order no. ",
    "Invoice total ",
    "ISBN ",
    "Tracking code ",
    "Rechnung ",
    "Published ",
)
CONTACT_TEMPLATE = "~~~~@~~~~.com"
CONTACT_PREFIXES = (
    f"{CONTACT_TEMPLATE}, ",
    f"{CONTACT_TEMPLATE} ~~~~~ ",
    f"{CONTACT_TEMPLATE}\n",
)
NEUTRAL_PREFIXES = ("", "~~~~ ~~ ~~~~~~ ", "~~~~~~, ~~~ ", "~~~ ~~~~~.\n")
SUFFIXES = ("", ".", ", ~~~ ~~~~~.", " ~~~~ ~~.", "\n~~~~~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate sentences with `doc_id`, `text` and ground-truth `spans`: about half PII and half hard negatives."""

    def random_int(salt: str, bound: int, *extra_keys: Column) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt), *extra_keys), bound).cast(
            "int"
        )

    def choose(salt: str, choices: tuple[str, ...]) -> Column:
        return get(split(lit("|".join(choices)), r"\|"), random_int(salt, len(choices)))

    def choose_for_kind(salt: str, choices: dict[str, tuple[str, ...]]) -> Column:
        return get(
            array(*(choose(salt, choices[kind]) for kind in PII_KINDS)),
            random_int("kind", len(PII_KINDS)),
        )

    def fill_template(template: Column, salt: str) -> Column:
        def fill_placeholder(char: Column, pos: Column) -> Column:
            alphabets = {
                "#": string.digits,
                "%": string.hexdigits[:16],
                "~": string.ascii_lowercase,
            }
            replacements = (
                when(
                    char == placeholder,
                    substring(
                        lit(alphabet), random_int(salt, len(alphabet), pos) + 1, 1
                    ),
                )
                for placeholder, alphabet in alphabets.items()
            )
            return coalesce(*replacements, char)

        return array_join(transform(split(template, ""), fill_placeholder), "")

    is_pii = random_int("label", 2) == 0
    context_bucket = random_int("context", 100)
    pii_prefix = choose_for_kind("cue", PII_PREFIXES)
    negative_prefix = choose("cue", NEGATIVE_PREFIXES)
    follows_contact = context_bucket < when(is_pii, 20).otherwise(1)
    prefix = (
        when(follows_contact, choose("cue", CONTACT_PREFIXES))
        .when(context_bucket >= 55, when(is_pii, pii_prefix).otherwise(negative_prefix))
        .when(context_bucket >= 53, when(is_pii, negative_prefix).otherwise(pii_prefix))
        .otherwise(choose("cue", NEUTRAL_PREFIXES))
    )
    template = when(is_pii, choose_for_kind("form", PII_TEMPLATES)).otherwise(
        choose("form", HARD_NEGATIVE_TEMPLATES)
    )
    parts = spark.range(count).select(
        col("id").alias("doc_id"),
        when(is_pii, choose("kind", PII_KINDS)).alias("kind"),
        follows_contact.alias("follows_contact"),
        fill_template(prefix, "before").alias("before"),
        fill_template(template, "value").alias("value"),
        fill_template(choose("ending", SUFFIXES), "after").alias("after"),
    )
    digits = "regexp_replace(replace(value, '!', '0'), '[^0-9]', '')"
    check_digit = f"string(pmod(-{luhn_sum(digits)}, 10))"
    value_span = "named_struct('kind', kind, 'start', length(before), 'end', length(before) + length(value))"
    contact_span = (
        f"named_struct('kind', 'email', 'start', 0, 'end', {len(CONTACT_TEMPLATE)})"
    )
    return parts.selectExpr(
        "doc_id",
        f"concat(before, replace(value, '!', {check_digit}), after) AS text",
        f"array_compact(array(if(follows_contact, {contact_span}, NULL), if(kind IS NULL, NULL, {value_span}))) AS spans",
    )
