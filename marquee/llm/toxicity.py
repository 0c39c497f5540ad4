"""Deobfuscate texts and score them for toxicity."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    log,
    xxhash64,
)

from marquee.functions.columns import ColumnOrName
from marquee.llm.deobfuscation import TextRestorer, train_character_model
from marquee.llm.lexicon import Lexicon, Occurrences, fit_lexicon
from marquee.llm.shingles import compute_shingle_sets
from marquee.llm.texts import Batches, map_slices, map_texts
from marquee.operators.skew import top_per_group
from marquee.workspace import written

# Minimum lift (rate in toxic texts divided by rate in clean texts) for a feature to be selected.
_MIN_LIFT = 3


class ToxicityModel(NamedTuple):
    characters: Broadcast
    lexicon: Lexicon


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 15_000,
    max_features: int = 3000,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train a character model on all `docs` and a classifier on those in `labels` (doc_id, toxic).

    The classifier is fitted on at most `sample_per_class` labelled documents per class. Its candidate
    features are the `max_features` words and stems most associated with the toxic class.

    Null labels and ids are dropped. An id with multiple labels is toxic if any label is, and an id
    with multiple texts uses the first in sort order. With no toxic examples, all scores are low.
    """
    char_model = train_character_model(docs)
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    examples = _sample_examples(docs, doc_labels, char_model, sample_per_class)
    example_labels = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    targets = example_labels["toxic"].to_numpy().astype(np.int64)
    num_clean, num_toxic = np.bincount(targets, minlength=2).tolist()

    selected_features = _select_features(examples, num_clean, num_toxic, max_features)
    feature_values = _extract_features(
        examples, lambda occurrences: occurrences.among(selected_features)
    ).toArrow()
    example_indices = np.searchsorted(
        example_labels["doc_id"].to_numpy(), feature_values["doc_id"].to_numpy()
    )
    # Weight each example by the downsampling factor of its class.
    class_counts = doc_labels.agg(count_if(~col("toxic")), count_if("toxic")).first()
    class_weights = np.maximum(np.array(class_counts) / sample_per_class, 1)
    lexicon = fit_lexicon(
        feature_values.append_column("text", pa.array(example_indices)),
        targets,
        (class_weights / class_weights.min())[targets],
        penalty,
    )
    return ToxicityModel(
        char_model, lexicon._replace(features=selected_features[lexicon.features])
    )


def toxicity_score(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts score lowest."""
    restorer = TextRestorer(model.characters)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.lexicon.scores(restorer.restore(texts)))

    return map_texts(score_batch, "double", text)


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, char_model: Broadcast, limit: int
) -> DataFrame:
    """Sample and deobfuscate texts from each class, keeping at most two per near-duplicate cluster.

    Additional duplicates add no information and make their rare words appear predictive.
    """
    restorer = TextRestorer(char_model)

    def restore_and_fingerprint(texts: pa.Array) -> pa.Array:
        restored = restorer.restore(texts)
        # Near-duplicates usually share their two smallest shingle hashes.
        fingerprints = np.array(
            [shingles[:2].sum() for shingles in compute_shingle_sets(restored, 3)],
            np.uint64,
        )
        return pa.StructArray.from_arrays(
            [restored, fingerprints.view(np.int64)], ["text", "family"]
        )

    sample_order = [xxhash64("doc_id"), "doc_id"]
    clean, toxic = (
        doc_labels.filter(condition).orderBy(*sample_order).limit(limit)
        for condition in ("!toxic", "toxic")
    )
    sample = docs.select("doc_id", "text").join(broadcast(clean.union(toxic)), "doc_id")
    example = map_texts(
        restore_and_fingerprint, "text string, family long", "text"
    ).alias("example")
    examples = sample.select("doc_id", "toxic", example).select(
        "doc_id", "toxic", "example.*"
    )
    examples = written(top_per_group(examples, ["doc_id"], ["text"], 1))
    min_max_ids = examples.groupBy("family", "toxic").agg(
        expr("array(min(doc_id), max(doc_id)) AS ids")
    )
    selected_ids = written(min_max_ids.select(explode("ids").alias("doc_id")))
    return examples.join(broadcast(selected_ids), "doc_id", "left_semi")


def _extract_features(
    examples: DataFrame, feature_filter: Callable[[Occurrences], Occurrences]
) -> DataFrame:
    """Return each example's `feature` and `value` rows for the features that pass `feature_filter`."""

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            features = feature_filter(Occurrences.of(batch["text"])).counted()
            for name in ("doc_id", "toxic"):
                features = features.append_column(
                    name, batch[name].take(features["text"])
                )
            yield from features.drop_columns("text").to_batches()

    id_type = examples.schema["doc_id"].dataType.simpleString()
    schema = f"feature long, value double, doc_id {id_type}, toxic boolean"
    return map_slices(examples, extract, schema)


def _select_features(
    examples: DataFrame, num_clean: int, num_toxic: int, limit: int
) -> np.ndarray:
    """Select features that are frequent in toxic examples and much rarer in clean ones."""
    counts = _extract_features(examples, lambda occurrences: occurrences).groupBy(
        "feature"
    )
    counts = counts.agg(
        expr("count_if(toxic) AS hits"), expr("count_if(NOT toxic) AS others")
    )
    lift = col("hits") / (num_toxic + 1) / ((col("others") + 1) / (num_clean + 1))
    candidates = counts.filter((col("hits") > 1) & (lift >= _MIN_LIFT))
    top_features = candidates.orderBy(
        (col("hits") * log(lift)).desc(), "feature"
    ).limit(limit)
    return top_features.toArrow()["feature"].to_numpy()
