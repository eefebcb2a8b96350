"""The crawler, and readers and writers for formats that Spark does not support natively."""
