"""Quote identifiers and string literals for Spark DDL statements."""


def identifier(name: str) -> str:
    """Quote a database, table or column name, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
