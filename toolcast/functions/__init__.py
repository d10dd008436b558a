"""Row-level business rules, implemented as native column expressions that run in the JVM."""
