"""The legacy wine tag vocabulary, for catalogues without vocabulary tables.

Jobs take the vocabulary as two DataFrames (``pairing_synonyms`` with
``seq, source, target`` and ``pairing_exclusions`` with ``tag``); these
functions build them from the lists below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.sources.catalog import EXCLUSIONS_SCHEMA, SYNONYMS_SCHEMA

# Legacy synonyms, in priority order: (tag spelling to replace, canonical tag).
LEGACY_SYNONYMS = [
    ("Poultry", "Chicken and Turkey"),
    ("Beef", "Beef and Venison, Veal"),
    ("Veal", "Beef and Venison, Veal"),
    ("Beef and Venison", "Beef and Venison, Veal"),
    ("Game (deer, venison)", "Beef and Venison, Veal"),
    ("Cured Meat", "Cured meat"),
    ("Pasta", "Tomato-based Dishes"),
    ("Spicy food", "Chilis and Hot Spicy Foods"),
    ("Lean fish", "White Fish"),
    ("Rich fish (salmon, tuna etc)", "Meaty and Oily Fish"),
    ("Shellfish", "Shellfish, Crab and Lobster"),
    ("Goat's Milk Cheese", "Goats' Cheese and Feta"),
    ("Goat cheese", "Goats' Cheese and Feta"),
    ("Mature and hard cheese", "Manchego and Parmesan"),
    ("Cheddar", "Cheddar and Gruyere"),
    ("Gruyere", "Cheddar and Gruyere"),
    ("Blue cheese", "Blue Cheeses"),
    ("Mild and soft cheese", "Brie and Camembert"),
    ("Fruity desserts", "Fruit-based Desserts"),
]

# Legacy exclusions: tags never stored, lower case.
LEGACY_EXCLUSIONS = ["appetizers and snacks", "aperitif"]


def legacy_synonyms(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, source, target) for i, (source, target) in enumerate(LEGACY_SYNONYMS)]
    return spark.createDataFrame(rows, SYNONYMS_SCHEMA)


def legacy_exclusions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in LEGACY_EXCLUSIONS], EXCLUSIONS_SCHEMA)
