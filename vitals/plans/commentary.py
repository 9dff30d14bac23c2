"""Generate text commentary for each user's scorecard."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from vitals.functions.bands import GREEN, RED, YELLOW
from vitals.functions.sql import literal, lookup
from vitals.operators import USER_KEYS
from vitals.operators.columns import derive_columns, project, summarise
from vitals.plans.scorecard import (
    INDICATORS,
    digest_text_expr,
    concat_in_scorecard_order,
    scorecard_digest,
)

# Loads a model and returns the function that completes a batch of prompts.
type ModelLoader = Callable[[], Callable[[list[str]], Sequence[str]]]

# Prompt template; %s is replaced with the scorecard digest.
PROMPT = (
    "Below is one person's scorecard. Each of its nine lines gives an indicator's mean over the last two weeks and, "
    "in brackets, how far that lies above or below the month before. CTL is fitness, ATL is fatigue and TSB is "
    "freshness.\n\n%s\n\nIn three sentences, tell this person what is going well, what is slipping, and what to try "
    "next week.\n"
)

_FINDING_CONDITIONS = {
    "Needs attention": f"status = {literal(RED)}",
    "Worth watching": f"status = {literal(YELLOW)}",
    "On track": f"status = {literal(GREEN)}",
    "Moving the wrong way": f"trend_status = {literal(RED)}",
    "No recent data": "status IS NULL",
}


def make_pretrained_model_loader(
    name_or_path: str, max_new_tokens: int = 150
) -> ModelLoader:
    """Return a loader for a causal language model. Executors need the `transformers` package and the model weights."""

    def load_model() -> Callable[[list[str]], list[str]]:
        try:
            from transformers import pipeline
        except ImportError as error:
            raise ImportError(
                "Commentary by a language model needs the transformers package."
            ) from error
        generator = pipeline("text-generation", model=name_or_path)
        options = {
            "max_new_tokens": max_new_tokens,
            "do_sample": False,
            "return_full_text": False,
        }
        return lambda prompts: [
            outputs[0]["generated_text"].strip()
            for outputs in generator(prompts, **options)
        ]

    return load_model


def generate_model_commentary(
    scorecard: DataFrame, load_model: ModelLoader, batch_size: int = 16
) -> DataFrame:
    """Generate commentary for each digest using batch inference. Each Python worker loads the model once."""

    def make_predictor() -> Callable[[np.ndarray], np.ndarray]:
        predict = load_model()
        return lambda prompts: np.array(predict(prompts.tolist()), dtype=object)

    commentary_udf = predict_batch_udf(
        make_predictor, return_type=StringType(), batch_size=batch_size
    )
    # Repartition explicitly: digests are tiny but inference is slow, so data size is a poor guide to parallelism.
    digests = scorecard_digest(scorecard).repartition(
        scorecard.sparkSession.sparkContext.defaultParallelism
    )
    prompts = derive_columns(
        digests, prompt=f"format_string({literal(PROMPT)}, digest)"
    )
    return project(
        prompts.withColumn("commentary", commentary_udf("prompt")),
        *USER_KEYS,
        "digest",
        "commentary",
    )


def scorecard_findings(scorecard: DataFrame) -> DataFrame:
    """Return each user's digest with `findings`, sentences that group the indicators by status."""
    title_expr = lookup(
        "metric", {metric: indicator.title for metric, indicator in INDICATORS.items()}
    )
    sentence_exprs = (
        f"concat('{heading}: ', nullif({concat_in_scorecard_order(f'IF({condition}, title, NULL)', ', ')}, ''), '.')"
        for heading, condition in _FINDING_CONDITIONS.items()
    )
    findings_expr = f"concat_ws(' ', {', '.join(sentence_exprs)})"
    return summarise(
        derive_columns(scorecard, title=title_expr),
        USER_KEYS,
        digest=digest_text_expr(),
        findings=findings_expr,
    )
