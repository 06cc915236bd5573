SELECT $export_columns FROM ($_csv_records) WHERE outcome <> 'skipped'
