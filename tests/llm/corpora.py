"""Helpers for generating small synthetic test corpora."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(seed, num_words, vocabulary=5000):
    """Generate ``num_words`` random words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def random_texts_with_repeats(seed, num_documents, alphabet, separator=""):
    """Generate texts from random, periodic and copied segments over a small alphabet, with repeats of any length."""
    rng, texts = random.Random(seed), []
    for _ in range(num_documents):
        text = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts or [[]])
            random_value = rng.random()
            if random_value < 0.45:
                start = rng.randrange(len(source) + 1)
                text += source[start : start + rng.randrange(70)]
            elif random_value < 0.6:
                text += rng.choices(alphabet, k=rng.randint(1, 6)) * rng.randrange(25)
            else:
                text += rng.choices(alphabet, k=rng.randrange(50))
        texts.append(text)
    return [separator.join(text) for text in texts]


def table(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
