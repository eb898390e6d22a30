-- The scalar functions, as DuckDB macros for the SQL definitions that the tests compare queries with.

CREATE MACRO field(doc, json_path) AS
    json_extract_string(CASE WHEN json_valid(doc) THEN doc END, json_path);

CREATE MACRO as_bigint(txt) AS
    CASE WHEN regexp_full_match(txt, ' *[+-]?[0-9]+ *') THEN try_cast(txt AS BIGINT) END;

CREATE MACRO as_int(txt) AS
    try_cast(as_bigint(txt) AS INTEGER);

CREATE MACRO number_text(txt) AS
    nullif(regexp_extract(txt, '^ *([+-]?[0-9]+(\.[0-9]+)?|-?(0|[1-9][0-9]*)(\.[0-9]+)?[eE][+-]?[0-9]+) *$', 1), '');

CREATE MACRO as_number(txt) AS
    try_cast(number_text(txt) AS DOUBLE);

CREATE MACRO comma_number(txt) AS
    as_number(replace(txt, ',', '.'));

CREATE MACRO grouped_money(txt) AS
    try_cast(number_text(replace(replace(txt, '.', ''), ',', '.')) AS DECIMAL(12, 2));

CREATE MACRO day_first(txt) AS
    CASE WHEN regexp_full_match(txt, ' *\d\d?/\d\d?/\d{4}( \d\d?:\d\d?(:\d\d?)?)? *')
        THEN try(strptime(trim(txt, ' '), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])) END;

CREATE MACRO iso_time(txt) AS
    try_cast(
        regexp_extract(txt, '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)? *$', 1)
        AS TIMESTAMP
    );

CREATE MACRO stripped(txt) AS
    regexp_replace(txt, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g');

CREATE MACRO lookup_key(txt) AS
    lower(trim(txt, ' '));

CREATE MACRO folded(txt) AS
    replace(replace(replace(replace(strip_accents(lower(txt)), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o');

CREATE MACRO words_only(txt, unwanted) AS
    trim(regexp_replace(regexp_replace(txt, unwanted, '', 'g'), ' +', ' ', 'g'), ' ');

CREATE MACRO cents(num) AS
    try_cast(try_cast(CAST(num AS VARCHAR) AS DECIMAL(38, 20)) AS DECIMAL(18, 2));

CREATE MACRO total(num) AS
    CAST(coalesce(sum(cents(num)), 0) AS DECIMAL(18, 2));

CREATE MACRO tally(test) AS
    count(CASE WHEN test THEN 1 END);

CREATE MACRO plain_number(num) AS
    regexp_replace(CAST(CAST(CAST(num AS VARCHAR) AS DECIMAL(38, 18)) AS VARCHAR), '\.?0*$', '');

CREATE MACRO month_of(moment) AS
    CAST(date_trunc('month', moment) AS DATE);
