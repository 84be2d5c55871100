"""Web archives (WARC 1.1, one gzip member per record): a writer and a splittable reader."""
