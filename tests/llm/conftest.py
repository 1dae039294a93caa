import os
import random
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

from cinerank.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("local[8]", 8, checkpoint_dir=tempfile.mkdtemp(prefix="cinerank-test-"))
    yield session
    session.stop()


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Made-up (doc_id, text) rows: prose, exact and near copies, shared
    passages, one long text, and odd rows: null, empty, blank, one word,
    repeated rows, accents, runs of white space."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [_prose(rng, words, rng.randint(5, 200)) for _ in range(60)]
    passage = _prose(rng, words, 60)
    texts += [f"{_prose(rng, words, 30)} {passage} {_prose(rng, words, 30)}" for _ in range(6)]
    long = _prose(rng, words, 3000)
    texts += [texts[0]] * 7 + [texts[1] + " end", texts[1] + " stop", long, long[:9000] + " cut"]
    texts += ["", None, None, "   \n\t ", "one", "One", "two words", "ab " * 300, "x" * 700, "İstanbul K A  b\n\n c \n",
              "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", "GNU General Public\nLicense; mit-license"]
    out = [(k, t) for k, t in enumerate(texts)]
    return out + [(3, texts[3]), (None, "no id at all"), (3, "another text for this id")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """``rows`` as a table with columns whose names operators use themselves."""
    data = [(i, t, "en", "src", len(t or ""), 1, "x") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long, start int, f string").repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
