"""Translator and model stubs backed by two lookup tables, so jobs can run without the external services."""

import hashlib
import json
from collections.abc import Callable, Mapping

import regex
from pyspark.sql import DataFrame

from newssift.services.classifier import HTTP_OK, Classifier, ServiceResponse

# Cap the lookup table size, because each task gets its own copy.
MAX_WORD_LIST = 100_000

_WORD_PATTERN = regex.compile(r"\p{L}+")
_MAX_CACHED_CHUNKS = 200_000


class _ChunkCache(dict):
    """Memoizes a function over space-delimited chunks of text. Chunks repeat often, and no word spans a space."""

    def __init__(self, compute: Callable[[str], object]):
        self.compute = compute

    def __missing__(self, chunk: str) -> object:
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        return self.setdefault(chunk, self.compute(chunk))

    def over(self, text: str) -> map:
        """Apply the memoized function to each chunk of the text."""
        return map(self.__getitem__, text.split(" "))


class GlossaryTranslator:
    """Replaces glossary words, matched case-insensitively, and leaves all other text unchanged."""

    max_length = 4_999

    def __init__(self, glossary: Mapping[str, str]):
        self.glossary = dict(glossary)
        self.version = f"stand-in glossary {_fingerprint(glossary)}"
        self._translations = _ChunkCache(self._translate_words)

    def translate(self, text: str) -> str:
        """Translate word by word. Like the real service, reject text longer than ``max_length``."""
        if len(text) > self.max_length:
            raise ValueError(f"cannot translate more than {self.max_length} characters")
        return " ".join(self._translations.over(text))

    def _translate_words(self, text: str) -> str:
        return _WORD_PATTERN.sub(
            lambda match: self.glossary.get(match[0].lower(), match[0]), text
        )


class TermWeightModel:
    """Classifies text as fake when the sum of its term weights is positive."""

    max_length = 1_000

    def __init__(self, weights: Mapping[str, int]):
        self.weights = dict(weights)
        self.version = f"stand-in term weights {_fingerprint(weights)}"
        self._chunk_weights = _ChunkCache(self._weigh_words)

    def post(self, request: str, timeout_s: float) -> ServiceResponse:
        """Handle a JSON request like the real model, returning HTTP 500 for text longer than ``max_length``."""
        text = json.loads(request)["text"]
        if len(text) > self.max_length:
            return ServiceResponse(500, "text too long")
        label = "FAKE" if sum(self._chunk_weights.over(text)) > 0 else "REAL"
        return ServiceResponse(
            HTTP_OK, f'{{"text": {json.dumps(text)}, "label": "{label}"}}'
        )

    def _weigh_words(self, text: str) -> int:
        return sum(
            self.weights.get(word.lower(), 0) for word in _WORD_PATTERN.findall(text)
        )


def build_offline_classifier(glossary: DataFrame, model_terms: DataFrame) -> Classifier:
    """Build a classifier that uses both stubs, from tables of ``word, english`` and ``term, weight``."""
    return Classifier(
        build_offline_translator(glossary), build_offline_model(model_terms)
    )


def build_offline_translator(glossary: DataFrame) -> GlossaryTranslator:
    """Build the stub translator from a table of ``word, english``."""
    return GlossaryTranslator(_collect_as_dict(glossary.select("word", "english")))


def build_offline_model(model_terms: DataFrame) -> TermWeightModel:
    """Build the stub model from a table of ``term, weight``."""
    return TermWeightModel(_collect_as_dict(model_terms.select("term", "weight")))


def _collect_as_dict(lookup_df: DataFrame) -> dict:
    rows = lookup_df.take(MAX_WORD_LIST + 1)
    if len(rows) > MAX_WORD_LIST:
        raise ValueError(f"a stand-in takes at most {MAX_WORD_LIST} words")
    return dict(map(tuple, rows))


def _fingerprint(lookup: Mapping) -> str:
    return hashlib.sha256(json.dumps(sorted(lookup.items())).encode()).hexdigest()[:16]
