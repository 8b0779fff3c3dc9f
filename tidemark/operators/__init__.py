"""DataFrame -> DataFrame operators: filters, series, layouts, rendering, consumers."""
