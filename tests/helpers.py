from tabledeps.functions.masks import mask_from_names


def fd_set(df, columns):
    return {(mask_from_names(r["lhs"], columns), columns.index(r["rhs"])) for r in df.collect()}


def lines_df(spark, text):
    """A one-column DataFrame of lines; ``text`` lists them separated by spaces."""
    lines = text.split(" ") if text else []
    return spark.createDataFrame([(x,) for x in lines], "line string")
