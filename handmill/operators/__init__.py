"""DataFrame operators that Spark lacks, or whose built-in versions don't scale to very large groups."""
