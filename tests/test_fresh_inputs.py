"""Jobs read their inputs anew: no rows of an earlier run stay behind in a session."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from roadlens.plans import cleaning


@pytest.fixture
def folder(tmp_path):
    def put(name):
        for table in ("accidents", "population_pages"):
            shutil.copyfile(os.path.join(os.environ["TEST_DATA_DIR"], name, f"{table}.parquet"), tmp_path / f"{table}.parquet")
        return str(tmp_path)

    return put


def test_categorical_columns_follow_the_stored_schema(spark, folder, tmp_path):
    table = spark.read.parquet(f"{folder('sf0.001')}/accidents.parquet").limit(5)
    table.withColumns({"speed_limit": F.col("speed_limit").cast("string"), "note": F.lit("x")}).write.parquet(str(tmp_path / "new" / "accidents.parquet"))
    names = {r.column_name for r in cleaning.categorical_columns(spark, str(tmp_path / "new")).collect()}
    assert {"speed_limit", "note", "time"} <= names and "number_of_vehicles" not in names
