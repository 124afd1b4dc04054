import re

from quarry.operators.generation import batch_generation_model_job, follow_words, generate, summary_prompts


def plain_answer(prompt):
    """The same answer by counting again for every word."""
    words, out = re.split(r"[\t-\r \x85\xa0  ]+", prompt), []
    words = [w for w in words if w]
    best = lambda among: min(sorted(set(among)), key=lambda w: -among.count(w)) if among else None
    word = best(words)
    while word and len(out) < 200:
        out.append(word)
        word = best([b for a, b in zip(words, words[1:]) if a == word and b not in out])
    return " ".join(out)


def test_words_follow_their_prompt():
    assert follow_words("b a b c a b d") == "b a"
    assert follow_words("x y\x1fz x y\x1fz") == "x y\x1fz"  # no Unicode white space
    assert follow_words(" ") == ""
    assert len(follow_words(" ".join(f"{k:04}" for k in range(900))).split()) == 200


def test_all_documents(spark, data_dir):
    rows = batch_generation_model_job(spark, f"{data_dir}/odd").collect()
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").where("text is not null").collect()
    expected = [f"Summarize the following document '{'Unknown Document' if d.source is None else d.source}':{d.text}Please provide the summary and key points." for d in docs]
    assert sorted(r.prompt for r in rows) == sorted(expected)
    assert all(r.generated == plain_answer(r.prompt) for r in rows if len(r.prompt) < 3000)


def test_braces_and_another_model(spark):
    docs = spark.createDataFrame([(1, "{context}", "a {document_name} b"), (2, None, None)], "doc_id long, source string, text string")
    answered = generate(summary_prompts(docs), lambda: lambda prompts: [p.upper() for p in prompts]).collect()
    assert [r.generated for r in answered] == ["SUMMARIZE THE FOLLOWING DOCUMENT '{CONTEXT}':A {DOCUMENT_NAME} BPLEASE PROVIDE THE SUMMARY AND KEY POINTS."]
