"""Credit-risk analytics on Spark: clean, profile, split, train, evaluate and monitor."""

from creditloom.spec import APPLICATIONS, LOANS, TableSpec

__all__ = ["APPLICATIONS", "LOANS", "TableSpec"]
