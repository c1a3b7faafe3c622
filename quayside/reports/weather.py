"""Chat messages with weather advice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from quayside.functions.columns import map_lookup
from quayside.functions.json_values import parse_json, get_typed_value

# Advice text by weather category.
ADVICE = {
    "Thunderstorm": "stay inside",
    "Drizzle": "take an umbrella",
    "Rain": "take an umbrella",
    "Snow": "travel safely",
    "Atmosphere": "wear a mask",
    "Clear": "take a walk",
    "Clouds": "grey skies",
}


def build_weather_messages(
    responses: DataFrame, column: str = "msg_value", advice: Mapping[str, str] = ADVICE
) -> DataFrame:
    """Parse JSON weather responses into ``city, category, description, advice, payload``.

    The source column is dropped. The payload is the JSON body of a chat message, or null if the
    category has no advice.
    """
    fields = {
        "city": get_typed_value(column, "string", "name"),
        "category": get_typed_value(column, "string", "weather", 0, "main"),
        "description": get_typed_value(column, "string", "weather", 0, "description"),
    }
    payload = to_json(struct(col("advice").alias("body")))
    return (
        responses.withColumn(column, parse_json(column))
        .withColumns(fields)
        .withColumn("advice", map_lookup("category", advice))
        .withColumn("payload", when(col("advice").isNotNull(), payload))
        .drop(column)
    )
