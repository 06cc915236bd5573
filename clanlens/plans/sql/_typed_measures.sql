CASE WHEN regexp_full_match(COLUMNS($measures_names),
                            '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[ \t-\r]*')
     THEN try_cast(regexp_replace(COLUMNS($measures_names),
                                  '(?s)[ \t-\r]*([+-]?)([0-9]*).*', '\10\2') AS INTEGER)
END
