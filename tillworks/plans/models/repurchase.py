"""Customer repurchase prediction using logistic regression on order history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, exp, expr, lit, when

from tillworks.functions.dates import to_calendar_date
from tillworks.operators.customers import filter_orders_with_customer
from tillworks.sources.tables import TableSource, read_table
from tillworks.storage.workspace import materialize

# Half-lives, in days, of the three exponentially decayed order counts.
HALF_LIVES = (15, 60, 240)
# Per-customer aggregate expressions over the order `age` in days.
FEATURES = (
    "ln(count(age))",
    "ln(min(age))",
    "ln(max(age) + 30)",
    *(f"log1p(sum(pow(0.5, age / {half_life})))" for half_life in HALF_LIVES),
)
REGULARIZATION = 0.001


def customer_repurchase_prediction(
    spark: SparkSession, source: TableSource, as_of: str = "2024-11-01", days: int = 60
) -> DataFrame:
    """Predict each customer's probability of ordering within `days` days from `as_of`.

    Only orders before `as_of` are read. The model is trained on features computed `days` days
    earlier, labeled by whether the customer ordered again, and then scores the features at `as_of`.
    """
    as_of_date = date.fromisoformat(as_of)
    columns = ("customer_id", "order_date")
    date_filter = f"order_date < TIMESTAMP_NTZ '{as_of_date}'"
    orders = filter_orders_with_customer(
        read_table(spark, source, "orders", *columns, where=expr(date_filter))
    )
    training_data = _build_labeled_features(
        orders, as_of_date - timedelta(days)
    ).select("features", "label")
    # Add one synthetic example per class so the model can be fit even without real examples.
    synthetic_examples = spark.range(2).selectExpr(
        f"array_repeat(0D, {len(FEATURES)})", "double(id)"
    )
    training_data = materialize(
        training_data.union(synthetic_examples), "repurchase-examples"
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    terms = (
        float(weight) * col("features")[i]
        for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, model.intercept)))
    return _build_labeled_features(orders, as_of_date).select(
        "customer_id", "order_num", "last_order_date", probability.alias("probability")
    )


def _build_labeled_features(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Build `features` and a `label` for each customer with orders before `cutoff_date`.

    The label indicates whether the customer ordered again on or after that date.
    """
    age = datediff(lit(cutoff_date), to_calendar_date("order_date"))
    return (
        orders.withColumn("age", when(age > 0, age))
        .groupBy("customer_id")
        .agg(
            count("age").alias("order_num"),
            F.max("order_date").alias("last_order_date"),
            array(*map(expr, FEATURES)).alias("features"),
            expr("double(count(*) > count(age)) AS label"),
        )
        .filter("order_num > 0")
    )
