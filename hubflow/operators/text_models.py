"""Looking texts up in a dictionary and scoring them with a model, inside tasks.

Both work as columns: Spark hands each task its texts in Arrow batches, and the automaton
or the model is built once per task, however many batches there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hubflow.functions.text import lower_per_code_point, lower_term

Model = Callable[[list[str]], Sequence]


def found_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """The distinct terms found anywhere in the text, case-insensitively, sorted; none in a null text.

    An Aho-Corasick automaton reads each text once, so the time does not depend on the
    number of terms.  Empty terms are left out.
    """
    words = sorted({lower_term(term) for term in terms} - {""})

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word in words:
            automaton.add_word(word, word)
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([sorted({word for _, word in automaton.iter(text)}) if text and words else [] for text in texts], dtype=object)

    # A filter on the result must not make Spark search every text a second time.
    return find.asNondeterministic()(lower_per_code_point(text))


def model_scores(text: Column | str, build_model: Callable[[], Model], returns: str = "double", batch_texts: int = 256) -> Column:
    """What a user's model says of each text.

    ``build_model`` is called once in every task, where it may load weights, and returns a
    function from a list of texts to one result each: a number, or a list of numbers for
    an embedding model with ``returns="array<float>"``.  It gets at most ``batch_texts``
    texts at a time and never a null one; a null text has a null result.
    """
    @F.pandas_udf(returns)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = build_model()
        for texts in batches:
            results = pd.Series([None] * len(texts), dtype=object)
            present = texts[texts.notna()]
            for begin in range(0, len(present), batch_texts):
                part = present.iloc[begin:begin + batch_texts]
                for at, result in zip(part.index, model(part.tolist()), strict=True):
                    results[at] = result
            yield results if returns.startswith("array") else pd.to_numeric(results)

    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
