"""Publishing the company table without the personal tax numbers that sole traders carry in their names."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from junta.session import work_dir
from junta.sinks import files
from junta.sources import tables

# A tax number has eleven digits; longer runs may hold one anywhere.
NUMBER_RUN, NUMBER_AT_END = r"[0-9]{11,}", r"([0-9]{11})\z"
MASK = "***"


def mask_owners(companies: DataFrame, secret: str) -> DataFrame:
    """`companies` with the numbers in `razao_social` masked, and `owner`, a pseudonym of the number that ends a name.

    Two rows have the same pseudonym exactly if their names end in the same eleven digits; it is NULL for other names. It
    is a keyed digest: there are too few tax numbers for a plain one, which anybody could compute for all of them. The key
    travels inside the function and not as a value of the query, whose text is written to logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def pseudonym(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda number: hmac.new(key, number.encode(), "sha256").hexdigest(), na_action="ignore")

    number = F.nullif(F.regexp_extract("razao_social", NUMBER_AT_END, 1), F.lit(""))
    return companies.withColumn("owner", pseudonym(number)).withColumn("razao_social", F.regexp_replace("razao_social", NUMBER_RUN, MASK))


def masked_company_publish(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The company table as published for analysts. Without a `secret`, pseudonyms are new in each run."""
    masked = mask_owners(tables.loaded_companies(spark, data_dir), secret or secrets.token_hex(32))
    return files.full_refresh(masked, f"{work_dir(spark, 'masked_company_publish')}/published", allow_empty=True)
