"""Synthetic test data: prose in two artificial languages, junk text, and a small corpus of edge cases."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

SYLLABLES = {
    "ta": "ta ko mi nu la se ri po va ne do fi".split(),
    "zh": "zhö rü bra gän stu äl wch ßen dry omp ux ty".split(),
}
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
FOOTER = "All of this text is made up, and so is this Footer."


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_words(rng: random.Random, num_words: int, lang: str = "ta") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, lang: str = "ta") -> str:
    words = generate_words(rng, num_words, lang)
    return "\n".join(
        " ".join(words[start : start + 25]).capitalize() + "."
        for start in range(0, num_words, 25)
    )


def generate_junk_text(rng: random.Random, num_words: int) -> str:
    join_with_noise = rng.choice(
        [" | ".join, "### ".join, lambda words: "!! ".join(words).upper()]
    )
    return "\n".join(
        join_with_noise(generate_words(rng, 15)) for _ in range(num_words // 15)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def build_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, duplicate rows and IDs, unusual characters and shared text."""
    rng = random.Random(0)
    passage = generate_prose(rng, 60)
    duplicate = generate_prose(rng, 80)
    near_duplicate = generate_prose(rng, 200)
    texts = [None, "", " \t\r\n\x0b\x0c", "\n\n", "one", "ONE", "12 34 !?"]
    texts += ["É é\u00a0x\u2003y \x1c 🙂\x00 İ ß", "x" * 70_000]
    texts += [
        generate_prose(rng, 30_000),
        "again " * 100,
        duplicate,
        duplicate,
        duplicate.replace(" ", "\t "),
        ascii_lower(duplicate),
    ]
    texts += [
        f"{near_duplicate} {generate_prose(rng, extra_words)}"
        for extra_words in (0, 20, 60, 130, 400)
    ]
    texts += [
        f"{generate_prose(rng, 40)} {passage} {generate_prose(rng, 40)}\n {FOOTER}\r"
        for _ in range(5)
    ]
    texts += [FOOTER, f"{FOOTER}\n{generate_prose(rng, 30)}\n{FOOTER.upper()}\n"]
    duplicate_row = (100, f"{generate_prose(rng, 50)}\n{FOOTER}")
    extra_rows = [
        duplicate_row,
        duplicate_row,
        (101, generate_prose(rng, 50)),
        (101, passage),
        (None, duplicate),
        (None, None),
        (None, None),
    ]
    return [
        *enumerate(texts),
        *extra_rows,
        (None, generate_prose(rng, 50)),
        (-(2**62), near_duplicate),
        (2**62, generate_prose(rng, 50)),
    ]


def generate_labelled_documents(num_docs: int) -> list[tuple[int, str, str, int]]:
    """Generate ``(doc_id, text, lang, quality)`` rows, where quality is 1 for prose and 0 for junk."""
    rng = random.Random(1)
    specs = [
        (
            1000 + n,
            rng.choice(list(SYLLABLES)),
            rng.randrange(30, 200),
            rng.random() < 0.7,
        )
        for n in range(num_docs)
    ]
    return [
        (
            (doc_id, generate_prose(rng, num_words, lang), lang, 1)
            if is_prose
            else (doc_id, generate_junk_text(rng, num_words), "ta", 0)
        )
        for doc_id, lang, num_words, is_prose in specs
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    items = [generate_prose(rng, 20), generate_prose(rng, 45)]
    labelled = generate_labelled_documents(120)
    contaminated_docs = [
        (200 + n, f"{generate_prose(rng, 50)} {item} {generate_prose(rng, 50)}")
        for n, item in enumerate(items)
    ]
    urls = [
        None,
        "",
        "no scheme/de/",
        "://",
        "http://Example.ORG",
        "http://a.example.org/en/12?x#y",
        "x://com/fr/",
    ]
    urls += [
        "https://example.org/en/2",
        "https://notexample.org/es/",
        "http://x.com/de/\n?u=ftp://b.org/",
    ]
    urls += ["a://é.COM?/de/", "http://user@example.org:80/es/"]
    ambiguous_labels = [(None, 1, 0), (9, None, None), (4, 0, 0), (4, 1, 0)]
    return {
        "documents": [
            *(
                (doc_id, text, None, None, None)
                for doc_id, text in build_edge_case_documents() + contaminated_docs
            ),
            *(
                (doc_id, text, lang, "made up", len(text))
                for doc_id, text, lang, _ in labelled
            ),
        ],
        "labels": [
            *((doc_id, quality, 0) for doc_id, _, _, quality in labelled * 2),
            *ambiguous_labels,
        ],
        "benchmark": [
            (1, items[0]),
            (1, items[0]),
            (None, items[1]),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "one"),
        ],
        "pages": [
            *((n, url, None) for n, url in enumerate(urls)),
            (5, urls[5], None),
            (None, urls[6], ""),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
