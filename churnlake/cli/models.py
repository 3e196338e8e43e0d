"""Commands that train a churn model and score customers with it."""

from argparse import Namespace

from pyspark.sql import SparkSession

from churnlake.cli.options import (
    LAKE_OPTIONS,
    MODEL_OPTION,
    SOURCE_OPTION,
    CommandRegistry,
    Option,
    get_lake,
    get_model_folder,
)
from churnlake.errors import LakeError
from churnlake.models import attributes, logistic
from churnlake.models.scoring import write_scores
from churnlake.operators.curation import to_curated
from churnlake.sources.delimited import TextFiles, read_source

command = CommandRegistry()


@command(
    *LAKE_OPTIONS,
    MODEL_OPTION,
    Option(
        "--attributes", action="store_true", help="learn from the whole curated record"
    ),
    Option("--penalty", type=float, help="ridge penalty (default: the model's own)"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a churn model on the feature table, save it, and show its odds ratios."""
    lake = get_lake(spark, args)
    hyperparams = {} if args.penalty is None else {"penalty": args.penalty}
    if args.attributes:
        model = attributes.fit_attribute_model(
            lake.table("curated").read(), **hyperparams
        )
    else:
        model = logistic.fit_logistic(lake.table("functional").read(), **hyperparams)
    if not model.is_fitted:
        raise LakeError("training needs both churned and retained customers")
    model.save(spark, get_model_folder(lake, args))
    model.odds_ratios(spark).show(1 + len(model.weights), truncate=False)


@command(*LAKE_OPTIONS, MODEL_OPTION, SOURCE_OPTION.optional())
def score(spark: SparkSession, args: Namespace) -> None:
    """Score customer files or the curated table with the saved model and overwrite churn_scores."""
    lake = get_lake(spark, args)
    if args.source:
        customers_df = to_curated(read_source(spark, TextFiles(args.source)))
    else:
        customers_df = lake.table("curated").read()
    write_scores(lake, customers_df, get_model_folder(lake, args))
