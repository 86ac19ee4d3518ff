"""Tests for secret detection and masking. All credentials in this file are fake."""

import ast
import base64
import random
import re
import time

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows, sha256
from tillcast.llm import queries
from tillcast.llm.secret_scan import find_secrets, mask_secrets, scan

VALUE = "Zk3!vQ9#mT"


def reference_spans(text):
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assign_pattern = name_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_literals(text):
    return [
        text[span.start : span.end] for span in scan(text) if span.kind == "literal"
    ]


@pytest.mark.parametrize(
    "source",
    [
        "db_pwd = 'VALUE'",
        'private final String adminPass = "VALUE";',
        "signing_key: str = b'VALUE'",
        'var passphrase string = "VALUE"',
        'authToken := "VALUE"',
        "'client_secret' => 'VALUE',",
        '{"db": {"pwd": "VALUE"}}',
        'settings["SMTP_PASS"] = "VALUE"',
        'char pwd[] = "VALUE";',
        'client.setPassword("VALUE")',
        '#define WIFI_PASS "VALUE"',
        "ENV DB_PASS VALUE",
        "export DB_PASS=VALUE",
        "db:\n  passphrase: VALUE  # rotate soon\n",
        "<db><password>VALUE</password></db>",
        '<add key="DbPassword" value="VALUE"/>',
        "- name: DB_PASS\n  value: VALUE\n",
        'pwd = os.environ.get("PWD_FOR_DB", "VALUE")',
        'const pwd = process.env.PWD || "VALUE"',
        'a = "VALUE"\nb = a\nconnect(user=name, pwd=b)',
        'RAW=VALUE\nDB_PASS="${RAW}"\n',
        "it's set by pwd = 'VALUE', isn't it",
        "Server=x;Pwd=VALUE;",
        'open("Pwd=VALUE;User Id=sam")',
        "DB_PWD=VALUE ./run.sh",
        "app:\n  private_key: |\n    VALUE\r\n  port: 80\n",
        'pwd = (\n    "VALUE"\n)',
        '{"pwd":\n    "VALUE"}',
    ],
)
def test_detects_literal_assigned_to_sensitive_name(source):
    assert scan_literals(source.replace("VALUE", VALUE)) == [VALUE]


def test_dollar_digit_prefix_is_not_a_variable_reference():
    assert scan_literals(f"DB_PWD=$2b{VALUE}\nDB_PASS=$OTHER_PASS_2") == [f"$2b{VALUE}"]


def test_detected_literals_match_python_ast_reference():
    rng = random.Random(1)
    for _ in range(200):
        names, lines = [], []
        for name in rng.choices(["a", "b", "host", "pwd", "db_pass"], k=6):
            literals = [repr(f"{VALUE}{rng.random()}") for _ in range(3)]
            value = " + ".join(rng.choices(literals + names, k=rng.randint(1, 3)))
            lines.append(
                rng.choice([f"{name} = {value}", f"{name}: str = (\n    {value}\n)"])
            )
            names.append(name)

        constants_by_name, expected = {}, set()
        for statement in ast.parse("\n".join(lines)).body:
            nodes = list(ast.walk(statement.value))
            constants = {node.value for node in nodes if isinstance(node, ast.Constant)}
            constants = constants.union(
                *(
                    constants_by_name[node.id]
                    for node in nodes
                    if isinstance(node, ast.Name)
                )
            )
            name = next(ast.iter_child_nodes(statement)).id
            constants_by_name[name] = constants
            expected |= constants if name in ("pwd", "db_pass") else set()
        assert set(scan_literals("\n".join(lines))) == expected


def test_detects_multiline_key_as_single_literal():
    body = base64.encodebytes(random.Random(1).randbytes(400)).decode()
    key = f"-----BEGIN MADE UP KEY-----\n{body}-----END MADE UP KEY-----"
    assert scan_literals(f"PRIVATE_KEY = '''{key}'''\nname = 'x'") == [key]


@pytest.mark.parametrize("size", [770, 1217, 6000, 300_000])
@pytest.mark.parametrize(
    "source",
    [
        "PRIVATE_KEY=VALUE",
        "app:\n  secret_key: VALUE  # rotate\n",
        "ENV CREDENTIALS VALUE\r\n",
    ],
)
def test_detects_unquoted_key_of_any_length(source, size):
    key = base64.b64encode(random.Random(1).randbytes(size)).decode()
    assert scan_literals(source.replace("VALUE", key)) == [key]


def test_values_in_long_unquoted_string_are_classified_independently():
    key = VALUE * 400
    assert scan_literals(f"pwd=example&salt={key}") == [key]
    assert scan_literals(f"url={key}&pwd={'x' * 4000}") == []
    assert scan_literals(f"pwd={key}dummy{key}") == []
    assert scan_literals(f"pwd={key};") == []


def test_masks_long_unquoted_key(spark):
    masked_df = mask_secrets(documents(spark, [f"PRIVATE_KEY={VALUE * 400}\nPORT=80"]))
    assert masked_df.first().text == "PRIVATE_KEY=<SECRET>\nPORT=80"


def test_concatenated_literals_are_classified_by_combined_value():
    source = (
        'a = "Zk3"\nb = "vQ9"\nunused = "mT7"\nc = a + b\nc += "!x2"\npwd = f"{c}#4"'
    )
    assert scan_literals(source) == ["Zk3", "vQ9", "!x2", "#4"]


@pytest.mark.parametrize(
    "source",
    [
        'greeting = "VALUE"',
        'password_file = "/etc/VALUE"',
        'if pwd == "VALUE": pass',
        'a = "VALUE"\na = prompt()\npwd = a',
        'pwd = os.environ["DB_PASS_2024"]',
        "pwd = settings.database.pwd2",
        'pwd = "<your-pass-here>"',
        'pwd = "${DB_PASS_2024}"',
        'pwd = "xxxxxxxxxxxx"',
        'secret:\n  "VALUE": 1',
        "The secret: nobody knows what lies beyond.",
    ],
)
def test_ignores_non_secret_text(source):
    assert scan_literals(source.replace("VALUE", VALUE)) == []


@pytest.mark.parametrize(
    "unit",
    [
        *("a=a+a\n", "(", "x=", "x=(", "pwd:", "<a>", "setA(", "a = str(", "x+"),
        *("token=", "key=", "key=value=", "pwd=Zk3!", "ENV@a,"),
        *("pwd=a;", "A=", " a: |\n", "x=(\n", "; a b"),
        *('\\"', '"a" ', '""" \n', "'\\\n", '="\n'),
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    def time_scan(repeats):
        start_time = time.thread_time()
        scan('a="Zk3!vQ9"\nx=' + unit * repeats + "\npwd=a")
        return time.thread_time() - start_time

    # A quadratic scan would take 400x as long on 20x the input.
    assert time_scan(40_000) < 80 * time_scan(2000) + 0.5


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"\"' :=\n🙂(",
        "Token",
        "api_key",
        "ſecret",
        "AKIA",
        "A1B2C3D4",
        "0123456789abcdef",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)
    ]
    rows = find_secrets(documents(spark, texts)).collect()
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.kind != "literal"
        ] == reference_spans(row.text)
    assert {span.kind for row in rows for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_detects_secret_in_text_with_single_indicator(spark):
    templates = [
        "pwd = 'VALUE'",
        "pwd: VALUE",
        "<pwd>VALUE</pwd>",
        "setPassword('VALUE')",
        "#define WIFI_PASS 'VALUE'",
        "ENV DB_PASS VALUE",
        "ARG DB_PASS VALUE",
        "AKIA" + "Z" * 12,
        "0a" * 16,
    ]
    prefix = "🙂 plain words\x00\n" * 2000
    texts = [prefix + template.replace("VALUE", VALUE) for template in templates]
    rows = find_secrets(documents(spark, [prefix, *texts])).orderBy("doc_id").collect()
    assert [len(row.spans) for row in rows] == [0] + [1] * len(templates)
    assert all([*map(tuple, row.spans)] == scan(row.text) for row in rows)


def test_masking_merges_overlapping_spans(spark):
    texts = [f'🙂 token = "{"0a" * 20}" and pwd = "{VALUE}".', None]
    masked_rows = mask_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in masked_rows] == [
        '🙂 <SECRET>" and pwd = "<SECRET>".',
        None,
    ]


def test_secret_spans_query_matches_reference_regexes(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir):
        spans, row = reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
