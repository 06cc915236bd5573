SELECT file_name, clan_tag, $_typed_columns FROM ($_csv_records) WHERE outcome = 'loaded'
