"""Delimited text input with declared types and spreadsheet-style null tokens.

Files are read by Spark's CSV source with every column as text, so that no
value is altered by type inference; one projection then nulls the missing-value
tokens and casts to the declared types, failing on a number that does not
parse.  The same typing step serves every other text-based source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.functions.columns import col

#: Field texts read as missing: the empty field and the null tokens of
#: spreadsheet and dataframe tools, matched on the whole field, case-sensitive.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


#: Texts that count as numbers when types are inferred.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T._parse_datatype_string(schema)
    return schema


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def type_text_columns(df: DataFrame, schema: T.StructType, null_tokens=NULL_TOKENS) -> DataFrame:
    """Null the token texts and cast text columns to the declared schema.

    A non-null field that does not convert to its numeric type fails the job,
    naming the column and the text.
    """
    exprs = []
    tokens = list(null_tokens)
    for f in schema.fields:
        raw = col(f.name)
        text = F.when(raw.isin(tokens), F.lit(None).cast("string")).otherwise(raw)
        if isinstance(f.dataType, T.StringType):
            exprs.append(text.alias(f.name))
            continue
        typed = text.try_cast(f.dataType)
        message = F.concat(F.lit(f"column {f.name}: cannot read {f.dataType.simpleString()} from text: "), text)
        checked = F.when(text.isNotNull() & typed.isNull(), F.raise_error(message).cast(f.dataType)).otherwise(typed)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            checked = F.nanvl(checked, F.lit(None).cast(f.dataType))
        exprs.append(checked.cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def infer_schema(text: DataFrame, null_tokens=NULL_TOKENS) -> T.StructType:
    """Settle the types of text columns over all rows, in one aggregate.

    A column is bigint if every present field is a whole number in its range, double if every
    one is a number, and otherwise text.  A column without any present field is double.
    """
    checks = []
    for i, name in enumerate(text.columns):
        present = ~col(name).isin(list(null_tokens))
        whole = col(name).rlike(r"^[+-]?\d+$") & col(name).try_cast("bigint").isNotNull()
        checks += [
            F.count(F.when(present, 1)).alias(f"n{i}"),
            F.count(F.when(present & whole, 1)).alias(f"whole{i}"),
            F.count(F.when(present & col(name).rlike(NUMBER), 1)).alias(f"number{i}"),
        ]
    found = text.agg(*checks).first() if checks else {}
    fields = []
    for i, name in enumerate(text.columns):
        n = found[f"n{i}"]
        kind = T.LongType() if n and found[f"whole{i}"] == n else T.DoubleType() if found[f"number{i}"] == n else T.StringType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType | str | None = None,
    null_tokens=NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header line into the declared schema, or into inferred types without one.

    Columns are matched by the names in the header, in any order.  All files must have the
    header of the first; another header, or a record with too many or too few fields,
    fails the job.

    Fields holding commas or quotes are double-quoted with inner quotes
    doubled.  Texts in ``null_tokens`` (matched on the whole field) read as
    null; any other text is kept exactly, white space and case included.
    ``multiline`` allows quoted line breaks at the cost of one task per file.
    """
    schema = None if schema is None else as_schema(schema)
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(paths).columns
    if schema is None and not header:
        raise ValueError(f"no header in {paths}, and no schema given")
    absent = [f.name for f in schema.fields if f.name not in header] if schema else []
    if header and absent:
        raise ValueError(f"no column {', '.join(absent)} in the header {header}")
    written = T.StructType([T.StructField(name, T.StringType()) for name in header]) if header else text_schema(schema)
    text = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(written)
        .csv(paths)
    )
    return type_text_columns(text, schema or infer_schema(text, null_tokens), null_tokens)
