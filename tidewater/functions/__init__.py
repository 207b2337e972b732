"""Column functions shared by the operators: string semantics, strict
number parsing and time formatting, all as Spark SQL expressions."""
