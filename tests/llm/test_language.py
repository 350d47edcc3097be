from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import data_dir
from voltmart.llm.language import (
    identify_languages,
    filter_by_language,
    page_evidence,
    train_text_model,
)
from voltmart.llm.queries import identified_languages, read_table

EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"
# This word is equally frequent in every language's training text, so it carries no signal on its own.
NEUTRAL = "x"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            f"{generate_text(seed, 100, language)} {NEUTRAL} {NEUTRAL} {NEUTRAL}",
            language,
        )
        for language in SYLLABLES
        for seed in range(20)
    ]
    return train_text_model(
        table(
            spark,
            [*rows, (None, "EN-us"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    rows = [
        (-1, generate_text(seed, 30, "es"), None, "news.diario.com")
        for seed in range(30)
    ]
    rows += [
        (-2, generate_text(seed, 30, "de"), None, "www.zeitung.com")
        for seed in range(30)
    ]
    rows += [
        (-3, generate_text(seed, 30, "en"), None, "www.daily.org") for seed in range(30)
    ]
    rows += [
        (1, NEUTRAL, "DE-at", None),
        (2, NEUTRAL, None, "tienda.mx"),
        (3, NEUTRAL, None, "news.diario.com"),
        (4, NEUTRAL, None, "unseen.zeitung.com"),
        (5, NEUTRAL, None, "unseen.org"),
        (6, generate_text("clear", 30, "en"), "de", "news.diario.com"),
        (7, NEUTRAL, None, None),
    ]
    result = {
        row.doc_id: row
        for row in identify_languages(
            table(spark, rows, EVIDENCE_SCHEMA), model
        ).collect()
    }
    assert [result[doc_id].language for doc_id in range(1, 7)] == [
        "de",
        "es",
        "es",
        "de",
        "en",
        "en",
    ]
    assert [doc_id for doc_id, row in result.items() if not row.accepted] == [7]


def test_edge_case_rows(spark, model):
    rows = [
        (1, None, "en", "a.uk"),
        (2, "", None, ""),
        (3, "12 %% 34", "en", None),
        (4, "это другой язык", "en", None),
    ]
    rows += [(None, generate_text(0, 200_000, "de"), None, None)] * 2
    result = identify_languages(
        with_conflicting_columns(
            table(spark, rows, EVIDENCE_SCHEMA), "prior", "language"
        ),
        model,
    ).collect()
    assert sorted((row.doc_id or 0, row.language, row.accepted) for row in result) == [
        *[(0, "de", True)] * 2,
        *((doc_id, "und", False) for doc_id in (1, 2, 3, 4)),
    ]


def test_filter_drops_rejected_documents_and_corrects_labels(spark, model):
    english = generate_text(1, 50)
    spanish = generate_text(2, 50, "es")
    rows = [
        (1, english, "en"),
        (1, english, "en"),
        (2, spanish, "en"),
        (None, spanish, None),
        (3, None, "en"),
    ]
    documents = with_conflicting_columns(
        table(spark, [(*row, None, 0) for row in rows], DOCUMENT_SCHEMA),
        "accepted",
        "host",
    )
    filtered = filter_by_language(documents, model)
    assert filtered.columns == documents.columns
    assert sorted((row.doc_id or 0, row.lang) for row in filtered.collect()) == [
        (0, "es"),
        (1, "en"),
        (1, "en"),
        (2, "es"),
    ]
    assert [
        row.doc_id
        for row in filter_by_language(documents, model, wanted=["en"]).collect()
    ] == [1, 1]


def test_filter_keeps_documents_in_rarest_of_many_languages(spark):
    # These language codes are synthetic.
    labels = ["".join(letters) for letters in product("qrstuv", repeat=3)][:201]
    rows = [
        (doc_id, generate_text(label, 20), label, None, 0)
        for doc_id, label in enumerate(labels * 2)
    ]
    rare_row = (-1, generate_text("rare", 50, "es"), "es", None, 0)
    model = train_text_model(table(spark, [*rows, rare_row], DOCUMENT_SCHEMA))
    assert model.languages == ("es", *labels)
    assert list(
        map(
            tuple,
            filter_by_language(
                table(spark, [rare_row], DOCUMENT_SCHEMA), model
            ).collect(),
        )
    ) == [rare_row]


def test_empty_input(spark):
    documents = table(spark, [], DOCUMENT_SCHEMA)
    assert filter_by_language(documents, train_text_model(documents)).collect() == []


def test_page_evidence_extracts_text_declared_language_and_host(spark):
    rows = [
        (
            '<HTML class=a LANG="fr-CA"><script>a<b</script><nav>menu</nav><p>un&nbsp;mot<!-- no',
            "//u@WWW.Site.fr:80/",
        ),
        ("<meta content='de' http-equiv=Content-Language>Wort", "nothing here"),
        (None, None),
    ]
    pages = spark.createDataFrame(rows, "html string, url string").select(
        page_evidence(col("html"), col("url"))
    )
    assert [
        (row.text and row.text.split(), row.declared, row.host)
        for row in pages.collect()
    ] == [
        (["un", "mot"], "fr-CA", "www.site.fr"),
        (["Wort"], "de", "nothing"),
        (None, None, None),
    ]


def test_accuracy_on_held_out_documents_without_hints(spark):
    documents = read_table(spark, data_dir("sf0.01"), "documents")
    held_out = documents.filter("doc_id % 2 = 1").selectExpr(
        "*", "string(null) declared", "string(null) host"
    )
    result = identify_languages(
        held_out, train_text_model(documents.filter("doc_id % 2 = 0")), ["lang"]
    )
    assert (
        result.selectExpr("avg(int(accepted and language = lang))").first()[0] >= 0.99
    )


def test_every_document_and_page_gets_a_language(spark):
    result = identified_languages(spark, data_dir("sf0.001"))
    document_count, page_count, acceptance_rate = result.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(accepted))"
    ).first()
    assert (document_count, page_count) == (200, 50) and acceptance_rate >= 0.99
