"""Tests that SQL in the warehouse dialect returns the same results on Spark as in the warehouse."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quaywork import catalog
from quaywork.functions.draws import register_random_functions
from quaywork.plans.scripts import SqlRunner
from quaywork.sinks import tables
from quaywork.warehouse.digest import build_weekly_digest
from tests.support import collect_sorted_tuples, write_files

EXPRESSIONS = {
    "literals": {
        "0.1 + 0.2 # it's a double\n": 0.30000000000000004,
        "100000 * 100000": 10**10,
        "'''it's \"INT64\" # [x]\n'''": 'it\'s "INT64" # [x]\n',
        r"'\x41éé\t${a}' || r'\d'": "Aéé\t${a}\\d",
        r"b'a\xff'": b"a\xff",
        "NUMERIC '1.5'": Decimal("1.500000000"),
        "DATETIME '2021-01-02 03:04:05'": datetime(2021, 1, 2, 3, 4, 5),
        "ARRAY<FLOAT64>[1, 2]": [1.0, 2.0],
    },
    "casts": {
        "CAST(2.5 AS INT64)": 3,
        "CAST(-2.5 AS INT64)": -3,
        "CAST(TRUE AS INT64)": 1,
        "CAST('9007199254740993' AS INT64)": 9007199254740993,
        "SAFE_CAST('2.5' AS INT64)": None,
        "SAFE_CAST(1e30 AS INT64)": None,
        "CAST('1.5' AS FLOAT64)": 1.5,
        "CAST(1 AS BOOL)": True,
        "CAST(1.25 AS NUMERIC(3, 1))": Decimal("1.3"),
        "CAST(999999999999999999 AS STRING)": "999999999999999999",
    },
    "numbers": {
        "SAFE_DIVIDE(1, 0)": None,
        "IEEE_DIVIDE(-1, 0)": float("-inf"),
        "SAFE_ADD(2147483647, 1)": 2**31,
        "SAFE_SUBTRACT(0.5, 1)": -0.5,
        "SAFE_MULTIPLY(9223372036854775807, 2)": None,
        "DIV(-7, 2)": -3,
        "LOG(8, 2)": 3.0,
        "FLOOR(-1.5)": -2.0,
        "CEIL(1e30)": 1e30,
        "TRUNC(-1.5)": -1.0,
        "GREATEST(1, NULL)": None,
        "LEAST(2, 1, 3)": 1,
        "IS_NAN(IEEE_DIVIDE(0, 0)) AND IS_INF(IEEE_DIVIDE(1, 0))": True,
    },
    "text": {
        "SPLIT('a.b.', '.')": ["a", "b", ""],
        "SPLIT('aé', '')": ["a", "é"],
        "STRPOS('abc', 'c')": 3,
        "STARTS_WITH('abc', 'a') AND ENDS_WITH('abc', 'c')": True,
        "BYTE_LENGTH('é') + LENGTH(GENERATE_UUID())": 38,
        "TO_BASE64(FROM_HEX(REPEAT('00', 60)))": "A" * 80,
        "FROM_BASE64('YQ==')": b"a",
        "SUBSTR(SHA1(''), 1, 1) || SUBSTR(SHA256(''), 1, 1)": b"\xda\xe3",
        """JSON_EXTRACT_SCALAR('{"a": ["x"]}', '$.a[0]')""": "x",
        "REGEXP_EXTRACT('abc', 'x')": None,
        r"REGEXP_EXTRACT('a(1)', r'\(\d[()]')": "(1)",
        r"REGEXP_EXTRACT_ALL('a1b2', r'[a-z](?P<n>\d)')": ["1", "2"],
        r"REGEXP_CONTAINS('1\n', r'^\d$')": False,
        r"REGEXP_REPLACE('ab', '(a)', r'$\1')": "$ab",
        "TO_HEX(MD5(''))": "d41d8cd98f00b204e9800998ecf8427e",
        """JSON_VALUE('{"a": {"b": 1}}', '$.a.b')""": "1",
        """JSON_VALUE('{"a": {"b": 1}}', '$.a')""": None,
    },
    "arrays": {
        "[5, 6][OFFSET(1)]": 6,
        "SPLIT(UPPER('a,b'))[ORDINAL(1)]": "A",
        "[5, 6][SAFE_ORDINAL(0)]": None,
        "[STRUCT([1, 2] AS n)][SAFE_OFFSET(0)].n[1]": 2,
        "ARRAY_TO_STRING(ARRAY_REVERSE(['a', NULL, 'b']), '-')": "b-a",
        "GENERATE_DATE_ARRAY('2021-01-01', '2021-01-02')": [
            date(2021, 1, 1),
            date(2021, 1, 2),
        ],
        "GENERATE_ARRAY(3, 1)": [],
        "GENERATE_ARRAY(1, 5, 2)": [1, 3, 5],
        "ARRAY_LENGTH(ARRAY_CONCAT([1], [2], [3]))": 3,
        "2 IN UNNEST([1, 2]) AND 3 NOT IN UNNEST(CAST(NULL AS ARRAY<INT64>))": True,
    },
    "times": {
        "DATE_DIFF(DATE(2021, 2, 1), '2021-01-31', MONTH)": 1,
        "DATE_DIFF('2021-01-03', '2021-01-02', WEEK)": 1,
        "DATE_DIFF('2021-01-03', '2021-01-02', ISOWEEK)": 0,
        "DATETIME_DIFF(DATETIME '2021-01-01 01:00:00', DATETIME '2021-01-01 00:59:00', HOUR)": 1,
        "TIMESTAMP_DIFF(TIMESTAMP '2021-01-02 00:00:00', TIMESTAMP '2021-01-01 12:00:00', DAY)": 0,
        "DATE_ADD('2021-01-31', INTERVAL 2 - 1 MONTH)": date(2021, 2, 28),
        "DATETIME_SUB(DATETIME '2021-01-01', INTERVAL 90 MINUTE)": datetime(
            2020, 12, 31, 22, 30
        ),
        "DATE_TRUNC(DATE '2021-01-06', WEEK)": date(2021, 1, 3),
        "DATE_TRUNC(DATE '2021-05-06', QUARTER)": date(2021, 4, 1),
        "DATETIME(DATE '2021-01-01') < CURRENT_DATETIME()": True,
        "DATETIME_TRUNC(DATETIME '2021-01-06 01:02:03', HOUR)": datetime(2021, 1, 6, 1),
        "EXTRACT(ISOYEAR FROM DATE '2021-01-02')": 2020,
        "EXTRACT(WEEK FROM DATE '2021-01-02')": 0,
        "EXTRACT(DAYOFWEEK FROM DATE '2021-01-03')": 1,
        "FORMAT_DATE('%d of %b %Y', DATE '2021-01-06')": "06 of Jan 2021",
        "PARSE_DATE('%Y%m%d', '20210106')": date(2021, 1, 6),
        "SAFE.PARSE_DATE('%F', 'soon')": None,
    },
    "zones and fractions of seconds": {
        "DATE(DATETIME '2021-01-01 03:00:00', 'America/New_York')": date(2020, 12, 31),
        "DATETIME(TIMESTAMP('2021-01-01 09:00', 'Asia/Tokyo'), 'UTC')": datetime(
            2021, 1, 1
        ),
        "LAST_DAY(DATE '2020-02-03', MONTH)": date(2020, 2, 29),
        "LAST_DAY(DATE '2021-01-06', WEEK)": date(2021, 1, 9),
        "LAST_DAY(DATE '2021-05-06', QUARTER)": date(2021, 6, 30),
        "EXTRACT(MILLISECOND FROM DATETIME '2021-01-01 00:00:07.123456')": 123,
        "EXTRACT(MICROSECOND FROM DATETIME '2021-01-01 00:00:07.123456')": 123456,
    },
    "texts that are no value of a type": {
        "[SAFE_CAST('yes' AS BOOL), SAFE_CAST('1' AS BOOL)]": [None, None],
        "CAST('TRUE' AS BOOL)": True,
        "[SAFE_CAST('2021' AS DATE), SAFE_CAST('today' AS DATE)]": [None, None],
        "SAFE_CAST('2021-01-02 junk' AS DATE)": None,
        "CAST('2021-1-2' AS DATE)": date(2021, 1, 2),
        "CAST(CAST('2021-01-02T03:04:05' AS DATETIME) AS DATE)": date(2021, 1, 2),
        "SAFE_CAST('2021-01-02 03:04:05+01' AS DATETIME)": None,
        "SAFE_CAST('2021' AS TIMESTAMP)": None,
        "UNIX_SECONDS(CAST('1970-01-01 01:00:07+01:00' AS TIMESTAMP))": 7,
        "[SAFE_CAST('1d' AS FLOAT64), CAST('-1.5e1' AS FLOAT64)]": [None, -15.0],
        "CAST(CAST(NULL AS STRING) AS DATE)": None,
    },
    "local days and other weeks": {
        "EXTRACT(HOUR FROM TIMESTAMP '2021-01-01 03:00:00' AT TIME ZONE 'Asia/Tokyo')": 12,
        "FORMAT_TIMESTAMP('%F %H', TIMESTAMP '2021-01-01', 'America/New_York')": "2020-12-31 19",
        "EXTRACT(HOUR FROM PARSE_TIMESTAMP('%F %T', '2021-01-01 10:00:00', 'Asia/Tokyo'))": 1,
        "DATETIME(TIMESTAMP_TRUNC(TIMESTAMP '2021-01-01 20:00:00', DAY, 'Asia/Tokyo'))": datetime(
            2021, 1, 1, 15
        ),
        "DATE_TRUNC(DATE '2021-01-03', WEEK(MONDAY))": date(2020, 12, 28),
        "DATE_DIFF('2021-01-04', '2021-01-03', WEEK(MONDAY))": 1,
        "EXTRACT(WEEK(MONDAY) FROM DATE '2017-11-05')": 44,
        "LAST_DAY(DATE '2021-01-06', WEEK(FRIDAY))": date(2021, 1, 7),
        "CURRENT_DATE('Pacific/Kiritimati') > CURRENT_DATE('Pacific/Pago_Pago')": True,
        "DATETIME(2021, 1, 2, 3, 4, 5)": datetime(2021, 1, 2, 3, 4, 5),
        "GENERATE_DATE_ARRAY('2021-01-01', '2021-01-09', INTERVAL 1 WEEK)[1]": date(
            2021, 1, 8
        ),
        "GENERATE_DATE_ARRAY('2021-02-01', '2021-01-01', INTERVAL 1 MONTH)": [],
    },
    "signs, digits and positions": {
        "DIV(SIGN(-3), 1)": -1,
        "[SIGN(0.5), SIGN(0.0)]": [1.0, 0.0],
        "[TRUNC(-1.239, 2), TRUNC(1e300, 2)]": [-1.23, 1e300],
        "[SAFE_NEGATE(0x1F), SAFE_NEGATE(-9223372036854775807 - 1)]": [-31, None],
        "[RANGE_BUCKET(20, [0, 10, 20, 30]), RANGE_BUCKET(NULL, [0])]": [3, None],
        "[INSTR('banana', 'an', 3), INSTR('banana', 'an', NULL)]": [4, None],
        "UNICODE('€') + BYTE_LENGTH(SHA512(''))": 8364 + 64,
    },
    "trimming and cutting": {
        "LTRIM('00120', '0')": "120",
        "RTRIM('00120', '0')": "0012",
        "TRIM('xyaxx', 'yx')": "a",
        r"TRIM('\t a b\n') || LTRIM('\tc ') || RTRIM(' d ')": "a bc  d",
        "SUBSTR('abc', -5, 2) || SUBSTRING('abc', -2, 1) || SUBSTR('abc', 0, 1)": "abba",
        "LEFT('abc', 1) < RIGHT('abc', 1)": True,
        "CHR(8364) || REGEXP_SUBSTR('ab', 'a(.)')": "€b",
    },
    "numbers as text": {
        "CAST(12345678.0 AS STRING)": "12345678",
        "CAST(1.0 AS STRING) || CAST(100 AS STRING) || CAST('1.0' AS STRING)": "11001.0",
        "CAST(-0.00025 AS STRING)": "-0.00025",
        "CAST(1e15 AS STRING) || CAST(-1.5e-7 AS STRING)": "1e+15-1.5e-07",
        "CAST(IEEE_DIVIDE(-1, 0) AS STRING)": "-inf",
        "CAST(NUMERIC '10.50' AS STRING) || CAST(NUMERIC '20' AS STRING)": "10.520",
        "STRING(TIMESTAMP '2021-01-01 10:00:00')": "2021-01-01 10:00:00+00",
        """FORMAT("%'.2f%% of %03i %s", NUMERIC '-1204.5', 7, 'it')""": "-1,204.50% of 007 it",
        "FORMAT('%d', NULL)": None,
        "TO_JSON_STRING(STRUCT(1.0 AS a, NULL AS b, '2.0' AS c))": '{"a":1,"b":null,"c":"2.0"}',
    },
    "wide integers": {
        "2147483647 + 1": 2**31,
        "1 << 40": 2**40,
        "-1 >> 60": 15,
        "1 << 64 | 1 + 1 << 2 << 1": 16,
        "LENGTH('abc') * 1000000000": 3 * 10**9,
        "DATE '2021-01-01' + 2 - 1": date(2021, 1, 2),
        "CEILING(1.5)": 2.0,
    },
    "not a number": {
        "IEEE_DIVIDE(0, 0) > 0": False,
        "IEEE_DIVIDE(0, 0) = IEEE_DIVIDE(0, 0)": False,
        "IEEE_DIVIDE(0, 0) != IEEE_DIVIDE(0, 0)": True,
        "NOT 1 + 1 <= 2 * IEEE_DIVIDE(0, 0) - 1 named": True,
        "IEEE_DIVIDE(0, 0) >= NULL": None,
        "CASE WHEN 2.0 > 1 AND 'a' <> 'b' THEN 1 << 2 >= 4 END": True,
        "IEEE_DIVIDE(0, 0) > 1 + CASE WHEN 1 = 1 THEN 1 END * 2": False,
        "LEAST(1.0, IEEE_DIVIDE(0, 0))": float("nan"),
    },
    "array subqueries": {
        "ARRAY(SELECT x * 2 FROM UNNEST([1, 3, 2]) AS x WHERE x > 1 ORDER BY x DESC)": [
            6,
            4,
        ],
        "ARRAY(SELECT DISTINCT x FROM UNNEST([2, 2, NULL, 1]) x ORDER BY x LIMIT 2)": [
            None,
            1,
        ],
        "ARRAY(SELECT x FROM UNNEST(CAST(NULL AS ARRAY<ARRAY<INT64>>)) x)": [],
    },
}

QUERIES = {
    "SELECT id, tag, n FROM t, UNNEST(tags) AS tag WITH OFFSET n": [
        (1, "a", 1),
        (1, "b", 0),
    ],
    "SELECT id, x, FROM t LEFT JOIN UNNEST(t.tags) x WHERE id > 1": [(2, None)],
    "SELECT id, x FROM t LEFT JOIN UNNEST(tags) x ON x = 'a'": [(1, "a"), (2, None)],
    "SELECT APPROX_QUANTILES(n, 2) FROM UNNEST([1, 5, 9]) n": [([1, 5, 9],)],
    "SELECT LOGICAL_AND(id > 1), LOGICAL_OR(id > 1) FROM t": [(False, True)],
    "SELECT CAST(id / 4 AS INT64) AS n, COUNT(*) FROM t GROUP BY 1": [(0, 1), (1, 1)],
    "SELECT ARRAY_AGG(DISTINCT x IGNORE NULLS ORDER BY x) FROM UNNEST([2, NULL, 1, 2]) x": [
        ([1, 2],)
    ],
    "SELECT id FROM t WHERE EXISTS(SELECT 1 FROM UNNEST(tags) x WHERE x IN UNNEST(['a']))": [
        (1,)
    ],
    "SELECT a FROM UNNEST([STRUCT(1 AS a)])": [(1,)],
    "SELECT STRING_AGG(x, '+' ORDER BY x LIMIT 2) FROM UNNEST(['c', NULL, 'b', 'a']) x": [
        ("a+b",)
    ],
    "SELECT ARRAY_LENGTH(ARRAY_CONCAT_AGG([x, x])) FROM UNNEST([1, 2]) x": [(4,)],
    "SELECT (SELECT COUNTIF(x > 'a') FROM UNNEST(tags) x) FROM t": [(0,), (1,)],
    "SELECT STRING_AGG(x ORDER BY x), ARRAY_AGG(x ORDER BY x DESC LIMIT 1) "
    "FROM t, UNNEST(tags) x": [("a,b", ["b"])],
    "SELECT * EXCEPT (tags) FROM t QUALIFY RANK() OVER (ORDER BY id DESC) = 1 LIMIT 5": [
        (2,)
    ],
    "SELECT DISTINCT id, COUNT(*) OVER w AS n FROM t, UNNEST(tags) x QUALIFY n = 2 "
    "WINDOW w AS (PARTITION BY id) UNION ALL SELECT 9, 9": [(1, 2), (9, 9)],
    "SELECT tags FROM t QUALIFY COUNT(*) OVER () = 2 ORDER BY t.id DESC LIMIT 1": [
        ([],)
    ],
    "SELECT -id AS id FROM t QUALIFY COUNT(*) OVER () = 2 ORDER BY id LIMIT 1": [(-2,)],
    "SELECT * REPLACE (id * 10 AS id), id AS old FROM t WHERE id = 2": [(20, [], 2)],
    "SELECT DISTINCT * EXCEPT (tags) REPLACE (0 AS id) FROM t": [(0,)],
    "SELECT ARRAY_AGG(id), ARRAY_AGG(id ORDER BY id LIMIT 1) FROM t WHERE FALSE": [
        (None, None)
    ],
    "SELECT ARRAY_AGG(x ORDER BY MOD(x, 2) DESC, x NULLS LAST) FROM UNNEST([4, 3, NULL, 2, 1]) x": [
        ([1, 3, 2, 4, None],)
    ],
    "SELECT u.id AS k, ARRAY_AGG(x ORDER BY x DESC LIMIT 2), COUNT(*) "
    "FROM t AS u, UNNEST([1, 2, 3]) x WHERE x >= u.id GROUP BY k": [
        (1, [3, 2], 3),
        (2, [3, 2], 2),
    ],
    "SELECT MIN(id) OVER (ORDER BY id DESC), ARRAY_AGG(id) OVER w FROM t "
    "WINDOW w AS (ORDER BY id)": [(1, [1]), (2, [1, 2])],
    "SELECT IS_NAN(MIN(x)), COUNTIF(x > 0) FROM UNNEST([1.0, IEEE_DIVIDE(0, 0)]) x": [
        (True, 1)
    ],
    "SELECT x FROM UNNEST([1.0, IEEE_DIVIDE(0, 0)]) x ORDER BY x DESC LIMIT 1": [
        (1.0,)
    ],
    "SELECT MIN(id) AS low FROM t HAVING MIN(id) < 2 ORDER BY low": [(1,)],
    "SELECT PERCENTILE_CONT(id, 0.25) OVER () FROM t": [(1.25,), (1.25,)],
    "SELECT ANY_VALUE(x) FROM UNNEST([NULL, 5]) x": [(5,)],
    "SELECT FIRST_VALUE(x IGNORE NULLS) OVER () FROM UNNEST([NULL, 5]) x": [(5,), (5,)],
    "SELECT (SELECT MAX(u.id) FROM t AS u WHERE u.id = t.id) FROM t": [(1,), (2,)],
}


def test_rows_can_be_inserted_deleted_and_updated(spark, work, tmp_path):
    script = """
    CREATE TABLE t (id INT64, a STRING, b STRING);
    INSERT t (id, a, b) VALUES (1, 'x', 'y'), (2, 'x', 'y'), (NULL, 'x', 'y');
    DELETE FROM t AS old WHERE old.id IN (SELECT MIN(id) FROM t);
    UPDATE `t` SET a = CONCAT(b, ", where"), b = a WHERE id >= 2;
    SELECT * FROM t
    """
    runner = SqlRunner(spark, work.dataset, warehouse_dialect=True)
    result_df = runner.query(
        f"{write_files(tmp_path, {'script.sql': script})}/script.sql"
    )
    assert collect_sorted_tuples(result_df) == [(None, "x", "y"), (2, "y, where", "x")]


@pytest.fixture
def run(spark, work, tmp_path):
    def run_script(script, **parameters):
        path = f"{write_files(tmp_path, {'script.sql': script})}/script.sql"
        return SqlRunner(spark, work.dataset, warehouse_dialect=True).query(
            path, **parameters
        )

    return run_script


def test_temp_table_is_materialized_and_scoped_to_script(run):
    script = """
    CREATE TABLE a AS SELECT * FROM UNNEST([1, 2, 3]) AS x;
    CREATE TEMP TABLE saved AS SELECT * FROM a WHERE x > 1;
    DELETE FROM a WHERE x > 1;
    INSERT saved VALUES (4);
    UPDATE saved SET x = x + 1 WHERE saved.x = 4;
    INSERT a SELECT saved.x * 10 FROM saved;
    SELECT * FROM a UNION ALL SELECT COUNT(*) FROM saved
    """
    assert collect_sorted_tuples(run(script)) == [(1,), (3,), (20,), (30,), (50,)]
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run("SELECT * FROM saved")


def test_variables_and_parameters(run):
    script = """
    DECLARE n, unset INT64;
    DECLARE day DATE DEFAULT @start;
    DECLARE same DEFAULT 1 = 1;
    SET n = (SELECT MAX(x) FROM UNNEST([1, 7]) x);
    ASSERT n = 7 AS 'not reached';
    SELECT n, unset, day, same
    """
    assert collect_sorted_tuples(run(script, start=date(2021, 1, 5))) == [
        (7, None, date(2021, 1, 5), True)
    ]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run("SELECT n")
    with pytest.raises(Exception, match="too few"):
        run("ASSERT 1 > 2 AS 'too few'; SELECT 1")


def test_create_or_replace_table_can_change_schema(run):
    run("CREATE OR REPLACE TABLE t (a INT64, b NUMERIC(5, 2)); INSERT t VALUES (1, 2)")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run("CREATE OR REPLACE TABLE t AS SELECT 1 / (a - 1) AS c FROM t")
    assert collect_sorted_tuples(
        run("CREATE OR REPLACE TABLE t AS SELECT a, a + 1 AS c FROM t")
    ) == [(1, 2)]
    assert run("CREATE OR REPLACE TABLE t (z STRING); SELECT * FROM t").dtypes == [
        ("z", "string")
    ]
    assert [
        row.tableName for row in run("SHOW TABLES").filter("NOT isTemporary").collect()
    ] == ["t"]


def test_partitioned_table_preserves_column_order(spark, work, run):
    script = """
    CREATE TABLE t (day DATE, x INT64) PARTITION BY day;
    INSERT t VALUES (DATE '2021-01-01', 1), (DATE '2021-01-02', 2);
    UPDATE t SET x = 5 WHERE t.x = 2;
    SELECT * FROM t
    """
    assert collect_sorted_tuples(run(script)) == [
        (date(2021, 1, 1), 1),
        (date(2021, 1, 2), 5),
    ]
    assert catalog.get_table_layout(spark, work.table("t")).partition_columns == (
        "day",
    )


def test_merge(run):
    run("""CREATE TABLE t (k INT64, n INT64, note STRING);
        INSERT t VALUES (1, 1, 'a'), (2, 2, 'b'), (3, 3, 'c'), (4, 4, 'd');
        CREATE TABLE s (k INT64, n INT64, note STRING);
        INSERT s VALUES (1, 10, 'x'), (2, 0, 'x'), (5, 5, 'x'), (6, 6, 'x');
        MERGE t USING (SELECT * FROM s) AS new ON t.k = new.k
        WHEN MATCHED AND new.n = 0 THEN DELETE
        WHEN MATCHED THEN UPDATE SET n = t.n + new.n, note = CASE WHEN t.n = 1 THEN 'was 1' END
        WHEN NOT MATCHED AND k = 5 THEN INSERT (n, k) VALUES (n * 2, k)
        WHEN NOT MATCHED BY TARGET THEN INSERT ROW
        WHEN NOT MATCHED BY SOURCE AND t.k = 3 THEN DELETE""")
    expected = [(1, 11, "was 1"), (4, 4, "d"), (5, 10, None), (6, 6, "x")]
    assert collect_sorted_tuples(run("SELECT * FROM t")) == expected
    with pytest.raises(Exception, match="at most one source row"):
        run("MERGE INTO t USING s ON t.note = s.note WHEN MATCHED THEN DELETE")
    run(
        "MERGE t USING s ON t.k = s.k WHEN NOT MATCHED THEN INSERT VALUES (k, n, 'new')"
    )
    assert collect_sorted_tuples(run("SELECT * FROM t")) == sorted(
        [*expected, (2, 0, "new")]
    )


def test_unnested_struct_fields_resolve_without_alias(run):
    script = """SELECT age, d.claims, n
    FROM UNNEST([STRUCT(30 AS age, 1 AS claims)]) d, UNNEST([7]) n"""
    assert collect_sorted_tuples(run(script)) == [(30, 1, 7)]


def test_table_alias_resolves_to_row_struct(run):
    script = """CREATE TABLE t AS SELECT 'a' AS k, x FROM UNNEST([1, 3, 2]) x;
    CREATE TEMP TABLE latest AS
    SELECT ARRAY_AGG(t ORDER BY x DESC LIMIT 1)[OFFSET(0)] AS newest FROM t GROUP BY k;
    TRUNCATE TABLE t;
    SELECT newest.* FROM latest UNION ALL SELECT * FROM t"""
    assert collect_sorted_tuples(run(script)) == [("a", 3)]


def test_script_with_ddl_runs_unchanged(spark, work, tmp_path):
    script = f"""
    CREATE EXTERNAL TABLE `some-project.site.rates` (id INT64, rate FLOAT64) OPTIONS (
        format = 'CSV', uris = ['{tmp_path}/rates/*.csv'], skip_leading_rows = 1,
        field_delimiter = ';');
    CREATE EXTERNAL TABLE site.out (day DATE, ticket VARCHAR, bytes VARCHAR, rate DOUBLE)
    TYPE text LOCATION '{tmp_path}/out';
    CREATE TEMP TABLE some_names AS (SELECT * FROM site.names);
    CREATE TABLE site.named PARTITION BY DATE(at) CLUSTER BY id AS SELECT * FROM some_names;
    CREATE OR REPLACE TABLE site.named CLUSTER BY id AS SELECT DISTINCT * FROM site.named;
    CREATE TEMP FUNCTION twice(x FLOAT64) RETURNS FLOAT64 AS (x * 2);
    SELECT site.rand_date("2021-01-07", "2021-01-07") AS day,
           CAST (site.rand_range(5, 5) as STRING) AS ticket, bytes, twice(rate) AS rate
    FROM site.named JOIN `some-project`.site.rates USING (id)
    """
    files = {
        "names.sql": "CREATE EXTERNAL TABLE names (id INT64 NOT NULL, bytes VARCHAR) "
        "TYPE 'text' LOCATION",
        "names/a.csv": '1,"say ""site.names"", twice"\n',
        "rates/a.csv": "id;rate\n1;0.25\n",
        "script.sql": script,
    }
    write_files(tmp_path, files)
    register_random_functions(spark, work.dataset)
    dataset_mapping = dict.fromkeys(["site", "some-project.site"], work.dataset)
    runner = SqlRunner(spark, work.dataset, dataset_mapping, warehouse_dialect=True)
    runner.bind(f"{tmp_path}/names.sql", f"{tmp_path}/names")
    runner.append(f"{tmp_path}/script.sql", "site.out")
    expected = [(date(2021, 1, 7), "5", 'say "site.names", twice', 0.5)]
    assert collect_sorted_tuples(tables.read(spark, work.table("out"))) == expected
    output_lines = collect_sorted_tuples(spark.read.text(f"{tmp_path}/out"))
    assert output_lines == [('2021-01-07,5,"say ""site.names"", twice",0.5',)]


def test_weekly_digest_covers_text_and_catalog_tables(spark, work, run, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {"monday/a.csv": "job_a,1\njob_a,x\n\n"}
    )
    run("""CREATE TABLE scenario_pnl (jobid STRING, migration_pl FLOAT64);
        INSERT scenario_pnl VALUES
            ('job_a', -2500), ('job_a', 7), ('job_a', -1e9), ('job_a', IEEE_DIVIDE(0, 0)), ('b', 1);
        CREATE TABLE policy_quotes (quoted_at DATETIME, cover_start DATE, addons ARRAY<STRING>);
        INSERT policy_quotes VALUES
            (DATETIME '2021-01-03 00:00:00', DATE '2021-01-04', ['glass', NULL]),
            (DATETIME '2021-01-09 23:59:59', DATE '2021-01-13', ['glass']),
            (DATETIME '2021-01-10 00:00:00', NULL, ['glass'])""")
    assert collect_sorted_tuples(
        build_weekly_digest(spark, landing_dir, work.dataset)
    ) == [
        ("addons", "2021-01-03 ?", 1, 1),
        ("addons", "2021-01-03 glass", 2, 2.5),
        ("addons", "2021-01-10 glass", 1, None),
        ("landed", None, 1, 0),
        ("landed", "a", 2, 0.5),
        ("worst", "job_a", 2, -3),
    ]
