"""Jobs that read from the sales workbook folder."""
