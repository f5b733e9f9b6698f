import hashlib
import textwrap
from pathlib import Path

import pytest

from holdfast.llm import queries
from holdfast.llm.known_licenses import LICENSE_TEXTS, known_licenses
from holdfast.llm.licenses import scan_licenses
from holdfast.runtime import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows

NO_LICENSE = (None, "", None)

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
# Maps file names in SYSTEM_LICENSES_DIR to (SPDX identifier, terms).
LONG_LICENSES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic-1.0-Perl", "permissive"),
    "CC0-1.0": ("CC0-1.0", "public_domain"),
    "GFDL-1.2": ("GFDL-1.2", "copyleft"),
    "GFDL-1.3": ("GFDL-1.3", "copyleft"),
    "GPL-1": ("GPL-1.0", "copyleft"),
    "GPL-2": ("GPL-2.0", "copyleft"),
    "GPL-3": ("GPL-3.0", "copyleft"),
    "LGPL-2": ("LGPL-2.0", "copyleft"),
    "LGPL-2.1": ("LGPL-2.1", "copyleft"),
    "LGPL-3": ("LGPL-3.0", "copyleft"),
    "MPL-1.1": ("MPL-1.1", "copyleft"),
    "MPL-2.0": ("MPL-2.0", "copyleft"),
}


def scan_texts(spark, texts: list[str], licenses_df=None) -> list[tuple]:
    result_df = scan_licenses(documents(spark, enumerate(texts)), licenses_df).orderBy(
        "doc_id"
    )
    return [
        tuple(row)
        for row in result_df.select("license_id", "licenses", "terms").collect()
    ]


def as_block_comment(text: str, width: int) -> str:
    paragraphs = (textwrap.fill(paragraph, width) for paragraph in text.split("\n\n"))
    return textwrap.indent("\n\n".join(paragraphs), " * ", lambda _: True).replace(
        "\n", "\r\n"
    )


def test_matching_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    bulleted = (
        bsd.replace("1.", "-").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    texts = [
        f"MIT Licence\n\nCopyright (c) 2020 Acme\n\n{mit.replace('sublicense', 'sub-licence')}",
        f"/* © 1999 Acme\n{as_block_comment(mit.upper().replace(' AND ', ' & '), 31)}\n */",
        f"Copyright 2001-2004, Acme.\nAll rights reserved.\n{as_block_comment(bulleted, 52)}",
        LICENSE_TEXTS["BSD-2-Clause"].replace("above copyright", "above\ncopyright"),
    ]
    spdx_ids = ["MIT", "MIT", "BSD-3-Clause", "BSD-2-Clause"]
    assert scan_texts(spark, texts) == [
        (spdx_id, spdx_id, "permissive") for spdx_id in spdx_ids
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_long_licenses_match_regardless_of_formatting_or_appendix(spark):
    texts, expected = [], []
    for filename, (spdx_id, terms) in LONG_LICENSES.items():
        full_text = (SYSTEM_LICENSES_DIR / filename).read_text()
        body = "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2])
        # The copyright holder is fictional.
        reformatted = f"Copyright 2020 Acme\n{textwrap.indent(full_text.upper(), '# ')}"
        texts += [
            full_text,
            body,
            reformatted.replace("LICENSE", "LICENCE").replace("\n", "\r\n"),
        ]
        expected += [(spdx_id, spdx_id, terms)] * 3
    *actual, altered = scan_texts(
        spark, [*texts, texts[0].replace("perpetual", "brief", 1)]
    )
    assert actual == expected and altered[0] is None


def test_changed_wording_does_not_match(spark):
    texts = [
        LICENSE_TEXTS["MIT"].replace("is hereby", "is not"),
        "Not released under the MIT License.",
    ]
    assert scan_texts(spark, texts) == [NO_LICENSE] * 2


def test_matches_paragraphs_and_lines_and_reports_strictest_terms(spark):
    texts = [
        f"{random_text(0, 200_000)}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
        f"{as_block_comment(LICENSE_TEXTS['Apache-2.0'], 70)}\n\n{random_text(1, 50)}",
        f"{random_text(2, 50)}\nAll rights reserved.",
    ]
    assert scan_texts(spark, texts) == [
        (None, "CC-BY-NC-4.0,MIT", "non_commercial"),
        (None, "Apache-2.0", "permissive"),
        (None, "NONE", "proprietary"),
    ]


def test_each_known_text_matches_only_its_own_license(spark):
    licenses = known_licenses(spark).filter("text IS NOT NULL").collect()
    actual = scan_texts(spark, [row.text for row in licenses])
    assert actual == [(row.license_id, row.license_id, row.terms) for row in licenses]


def test_custom_license_table_allows_ties_and_empty_texts(spark):
    texts = {"B": "Share it.", "A": "share it", "Empty": "...", "Null": None}
    rows = (
        {"license_id": name, "terms": "copyleft", "text": text}
        for name, text in texts.items()
    )
    licenses_df = local_table(
        spark, rows, "license_id string, terms string, text string"
    )
    assert scan_texts(spark, ["SHARE\nIT", ""], licenses_df) == [
        ("A", "A,B", "copyleft"),
        NO_LICENSE,
    ]


def test_edge_case_rows_match_no_license(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "b")]
    actual = scan_licenses(documents(spark, [*rows, rows[3]])).collect()
    assert sorted_rows((r[0], *r[2:]) for r in actual) == sorted_rows(
        (i, *NO_LICENSE) for i, _ in rows
    )
    assert {r.doc_id: r.digest for r in actual}[4] == hashlib.sha256(
        b"twowords"
    ).hexdigest()
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_sample_notices_without_python_udfs(spark, small):
    result_df = queries.license_scan(spark, small)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    mit_notices_df = queries.read_documents(spark, small).filter(
        "text RLIKE '(?m)^Released under the MIT License[.]$'"
    )
    mit_matches_df = result_df.filter("licenses LIKE '%MIT%'")
    assert (
        mit_notices_df.count()
        == mit_notices_df.join(mit_matches_df, "doc_id").count()
        > 0
    )
