"""Generate labelled training data for the PII tagger when a corpus has no annotations.

Synthetic PII and hard negatives are inserted into corpus snippets. The tagger learns PII formats and context cues from
the templates, and ordinary text from the corpus. The cues are mostly English.
"""

from __future__ import annotations

import calendar
import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.workspace import materialize

SNIPPET_CHARS = 200

# Maps each entity kind to its preceding cues and its value templates. An empty cue means the format alone is enough.
# Template placeholders: 9 is a digit, ^ an uppercase letter, % a name, ~ a lowercase word and & a month.
ENTITY_TEMPLATES = {
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.|my name is|Name:|Dear|signed by|Regards,|Author:|patient",
        "% %|% %|% ^. %|%|% %-%",
    ),
    "address": (
        "|lives at|Address:|ship to|send it to",
        "99 % Street|999 % Avenue|9999 % Road|9 % Lane|999 % Drive|99 % % Boulevard|999 % Street, %, ^^ 99999",
    ),
    "birth_date": (
        "born|born on|date of birth:|DOB:|birthday is|geboren am",
        "99/99/9999|9999-99-99|99.99.9999|99 & 9999|9 & 9999|& 99, 9999|& 9, 9999",
    ),
    "id_number": (
        "SSN|SSN:|social security number|passport|passport no.|tax ID|national ID:",
        "999-99-9999|999-99-9999|^^9999999|^99999999|999999999|^^ 99 99 99 ^",
    ),
    "account": (
        "IBAN|IBAN:|account|bank account no.|card|card no.",
        "^^99 9999 9999 9999 9999 99|^^99999999999999999999|9999999999|9999 9999 9999 9999",
    ),
    "phone": (
        "call|call me at|phone|Phone:|Tel.|Tel:|mobile|fax|reach me on",
        "(999) 999-9999|999-999-9999|999.999.9999|999 9999 9999|99999 999999|99 99 99 99 99|+9 (999) 999-9999",
    ),
    "email": (
        "|Email:|write to|contact",
        "~@~.com|~.~@~.org|~99@~.net|~.99@~9.~.org|~ [at] ~ [dot] com|~.~ (at) ~ (dot) org|~(at)~.com",
    ),
}
HARD_NEGATIVES = (
    "|||in|on|at|by|to|is|the|and|or|for|from|with|version|page|order|published|updated on|about|number|see|no.|under the",
    "9|99|999|9999|99999|9.9|9.99.9|99.9.9.9|99.99|9,999|9999-99-99|99/99/9999|& 99, 9999|99 & 9999|9999-9999|99:99|"
    "%|% %|% % %|^^|^^^ ^^|^^ ^^-^^ 9.9|99 %|99 % %|~.com|~/~|9999999999999999|999999999|~9~99~9999~|% 9.9|"
    "% % % % %|% % % % % % % % % % % %|%. %. %.|%. %. %. %. %. %. %. %.|%, %, %, %, %, %, %, %|%. %|%. % %|~. %",
)


def _generate_value(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    generators = {
        "9": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "%": lambda: generate_word().title(),
        "~": generate_word,
        "&": lambda: calendar.month_name[rng.randint(1, 12)],
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def generate_synthetic_example(snippet: str, rng: Random) -> dict:
    """Return a ``text, spans`` row with a synthetic entity or hard negative inserted at a word boundary of the snippet."""
    kind = rng.choice([*ENTITY_TEMPLATES, *[None] * len(ENTITY_TEMPLATES)])
    cue, template = (
        rng.choice(choices.split("|"))
        for choices in ENTITY_TEMPLATES.get(kind, HARD_NEGATIVES)
    )
    # Drop words containing a digit or an @: they may be real PII, which must not be labelled as negative.
    words = [
        word for word in snippet.split(" ") if word and not re.search("[0-9@]", word)
    ]
    insert_idx = rng.choice([0, len(words), *[rng.randint(0, len(words))] * 4])
    prefix = "".join(f"{word} " for word in [*words[:insert_idx], cue] if word)
    value = _generate_value(template, rng)
    # Occasionally add a hard negative right after the value so the tagger learns entity boundaries.
    negative_cue, negative_template = (
        rng.choice(choices.split("|")) for choices in HARD_NEGATIVES
    )
    suffix_words = (
        [negative_cue, _generate_value(negative_template, rng), *words[insert_idx:]]
        if negative_cue and rng.random() < 0.3
        else words[insert_idx:]
    )
    suffix = rng.choice(["", "", ",", "."]) + "".join(
        f" {word}" for word in suffix_words
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def generate_seed_examples(
    docs: DataFrame, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text, spans`` from up to ``count`` hash-sampled documents, one snippet from each."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    start = 1 + F.pmod(
        F.hash(sample_hash), F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1))
    ).cast("int")
    snippet = F.substring("text", start, SNIPPET_CHARS)
    sampled_df = docs.where("text != ''").select(
        sample_hash.alias("draw"), snippet.alias("snippet")
    )
    # Downsample before the limit; otherwise every partition would contribute a full sample of its own.
    sample_modulus = max(1, docs.count() // max(1, count))
    sampled_df = (
        sampled_df.where(F.col("draw") % sample_modulus == 0)
        .orderBy("draw", "snippet")
        .limit(count)
    )
    snippets = [
        snippet for _, snippet in sorted(materialize(sampled_df).collect())
    ] or [""]
    rng = Random(seed)
    rows = [
        generate_synthetic_example(snippets[i % len(snippets)], rng)
        for i in range(count)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
