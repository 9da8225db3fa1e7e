"""Small test datasets with a high proportion of edge cases.

All names, passwords, session IDs, addresses and malformed records in this module are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote, quote_plus

# Start two days before the store dump so that there is traffic both before and after it.
START = datetime(2025, 3, 29, tzinfo=UTC)
FIRST_ID = 10**12

# The first name is the load-test account, which is chosen about a third of the time.
NAMES = [
    "tester",
    "ann",
    "Ann",
    "ann ",
    "",
    "12345",
    "zoë",
    "zoë",
    "a&b=c",
    "\U0001f409",
]
GUILDS = ["owls", "Owls", "red fox", "a,b", 'say "hi"', "élite", "c+d"]
ITEMS = ["sword", "sword", "potion", "shield", "rope", "Sword"]
SESSION_IDS = [f"s{i}" for i in range(8)]

_GAP_SECONDS = [0, 0, 0.000001, 0.5, 1, 20, 59.999999, 60, 300, 600, 900]
_LONG_GAP_SECONDS = [
    1800,
    3600,
    7199,
    7200,
    7200.999,
    7201,
    86_399,
    86_400,
    90_000,
    93_601,
]

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "/",
        "/?username=x",
        "//",
        "/status",
        "/status/",
        "/Login",
        "/login/",
        "?",
    ],
    *[
        "/buy",
        "/buy/",
        "/buy/a/b",
        "/buy/sword/",
        "/buy/sword?x=/",
        "/buy/%73word",
        "/b%75y/rope",
    ],
    *[
        "/buy%2Fsword",
        "/buy/a%2Fb",
        "/buy/a+b",
        "/buy/100%",
        "/buy/%zz%4",
        "/buy/%3Fx",
        "/buy/%0A",
    ],
    *[
        "/join_guild/%ff",
        "/join_guild/%e2%82",
        "/join_guild/%ED%A0%80",
        "/join_guild/%2520%20",
    ],
    *[
        "/join_guild/%F0%9F%90%89",
        "/join_guild/é%C3%A9",
        "/join_guild/" + "long" * 3000,
    ],
    *[
        "/login",
        "/login?",
        "/login?username",
        "/login?password=p",
        "/login?username=&password=",
    ],
    *[
        "/signup?username=a&username=b",
        "/signup?xusername=a&password",
        "/signup?&&username=a=b",
    ],
    *[
        "/signup?user%6Eame=esc&pass%77ord=p",
        "/signup?a=?username=b",
        "/login?Username=ann",
    ],
    *["/login?username=a+b%2Bc&password=%", "/login?username=a;password=b", "/login\n"],
]
EDGE_CASE_COOKIES = [
    *[
        None,
        "",
        "session_id=",
        "session_id",
        "session_id=; session_id=s1",
        "xsession_id=s1",
    ],
    *[
        "session_id=s1; session_id=s2",
        "a=b;   session_id=s2 ;c",
        "Session_ID=s1",
        "session_id=zz",
    ],
    *["a=session_id=s1", "session_id=a=b", "pad=" + "x" * 9000 + "; session_id=s3"],
]
_EDGE_CASE_HEADERS = [
    None,
    [("Accept-Language", "fr")],
    [("X", "1"), ("X-Y", ""), ("X", "2"), ("x", "3"), ("X", None), (None, "4"), None],
    [("username", "someone else"), ("Host", "proxy.example")],
    [("event_type", "buy_item")],
    [("event_type", "hacked"), ("item_type", "crown"), ("item_quality", "epic")],
    [
        ("inventory", "[]"),
        ("user_info", "{}"),
        ("guild_name", "spies"),
        ("return_code", "9"),
    ],
    [('quo"te\\', "line\nbreak é"), ("", "nameless")],
]
EDGE_CASE_PAYLOADS = [
    *[None, b"", b" ", b"{", b"[]", b"5", b"null", b'"buy_item"', b"{}", b"\xff\xfe"],
    b'{"event_type": "buy_item", "username": "cut',
    b'{"event_type": "buy_item", "username": "bad \xc3\x28 bytes"}',
    b'[{"event_type": "buy_item"}]',
    b'{"event_type": "login"} trailing',
    b'{"event_type": "login"}{"event_type": "login"}',
    b'],"values":[{"event_type":"buy_item","item_type":"sword"}',
    b'{"event_type":"login"}],"values":[{"event_type":"buy_item","item_type":"sword"}',
    b'{"event_type": "buy_item", "inventory": ["a"], "inventory": "[x]"}',
    b'{"event_type": 5}',
    b'{"event_type": null, "username": "ann"}',
    b'{"event_type": "Buy_Item", "username": "ann"}',
    b'{"EVENT_TYPE": "buy_item"}',
    b'{"event_type": "buy_item", "event_type": "login", "Cookie": "session_id=s1"}',
    b'{"event_type": "buy\\u005fitem", "username": "ann", "item_type": "sword"}',
    b' {\n "event_type": "buy_item",\n "item_type": "sword", "inventory": "sword"\n}\n',
    b'{"event_type": "buy_item", "username": 7, "item_type": [1, {"a": true}], "inventory": {}}',
    b'{"event_type": "buy_item", "username": "x", "item_type": "", "inventory": [null, 1, ""]}',
    b'{"event_type": "buy_item", "username": "y", "inventory": [], "user_info": {"password": ""}}',
    b'{"event_type": "join_guild", "username": "ann", "Host": "A.B.Example:8080"}',
    b'{"event_type": "join_guild", "username": "ann", "guild_name": "", "item_type": "sword"}',
    b'{"event_type": "signup", "user_info": "text", "return_code": 0, "Host": "localhost"}',
    b'{"event_type": "login", "user_info": {"password": 12, "inventory": 3, "guild": "owls"}}',
    b'{"event_type": "login", "user_info": {"a": 1, "a": 2, "inventory": ["x", null]}, "b": null}',
]
_BAD_TIMESTAMP_EVENTS = [
    {"event_type": "join_guild", "username": "ann", "guild_name": "owls"},
    {"event_type": "buy_item", "username": "ann", "item_type": "sword"},
]


class Request(NamedTuple):
    request_id: int
    request_ts: datetime
    client_ip: str | None = None
    url: str | None = None
    host: str | None = None
    user_agent: str | None = None
    accept: str | None = None
    cookie: str | None = None
    extra_headers: list | None = None
    offered_session_id: str | None = None


class Record(NamedTuple):
    msg_offset: int
    msg_partition: int
    topic: str
    msg_key: bytes | None
    msg_value: bytes | None
    msg_ts: datetime
    ts_type: int


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def record(offset, seconds, payload, partition=0):
    """Build a topic record from raw bytes or a dictionary, which is serialized as JSON."""
    encoded = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return Record(offset, partition, "events", None, encoded, at(seconds), 0)


def generate_request_log(seed, size=900):
    """Generate requests with duplicates, timestamp ties, out-of-order IDs, session collisions and gaps near the idle timeout."""
    rng = random.Random(seed)
    requests = []
    for i, seconds in enumerate(_generate_time_offsets(rng, size)):
        player_index = _random_player(rng)
        session_id = SESSION_IDS[player_index % len(SESSION_IDS)]
        late_id_offset = rng.randrange(1, 60) * size + 1 if rng.random() < 0.08 else 0
        request = Request(
            request_id=FIRST_ID + i * (size + 2) + late_id_offset,
            request_ts=at(seconds),
            client_ip=rng.choice(
                [None, "192.0.2.1", "192.0.2.1", f"2001:db8::{player_index}"]
            ),
            url=_random_url(rng, NAMES[player_index]),
            host=rng.choice([None, "play.example"]),
            user_agent=rng.choice([None, "client/1"]),
            cookie=_biased_choice(
                rng, f"theme=dark; session_id={session_id}", EDGE_CASE_COOKIES
            ),
            extra_headers=_biased_choice(rng, [], _EDGE_CASE_HEADERS, 0.75),
            offered_session_id=_biased_choice(rng, session_id, [None, *SESSION_IDS]),
        )
        requests += [request] * _biased_choice(rng, 1, [2, 3])
    rng.shuffle(requests)
    return requests


def generate_arrivals(requests):
    """Generate early, late, duplicate and missing arrivals, with jitter that reorders simultaneous requests."""
    rng = random.Random(0)
    return [
        (request.request_id, request.request_ts + timedelta(seconds=delay))
        for request in requests
        for delay in _biased_choice(
            rng, [rng.randrange(3) / 100], [[], [-30], [7300], [9, 260_000]]
        )
    ]


def topic(seed, size=700, wrong_times=()):
    """Generate topic records with duplicates, timestamp ties, gaps, dropped purchases and all ``EDGE_CASE_PAYLOADS``."""
    rng = random.Random(seed)
    inventories = {name: [] for name in NAMES}
    timed_payloads = []
    for seconds in _generate_time_offsets(rng, size):
        event = _random_event(rng, _random_player(rng), inventories)
        timed_payloads += [(seconds, event)] * _biased_choice(rng, 1, [0, 2, 3])
    timed_payloads += [
        (rng.choice(timed_payloads)[0], payload) for payload in EDGE_CASE_PAYLOADS
    ]
    timed_payloads += [
        (seconds, event) for seconds in wrong_times for event in _BAD_TIMESTAMP_EVENTS
    ]
    timed_payloads.sort(
        key=lambda entry: entry[0] + _biased_choice(rng, 0, [11, 70_000])
    )
    return [
        record(FIRST_ID + offset, seconds, payload, rng.randrange(3))
        for offset, (seconds, payload) in enumerate(timed_payloads)
    ]


def generate_store_dump():
    """Return the user and session records of a store dump, covering each type of corruption."""

    def make_user_json(session_datetime, **extra_fields):
        return json.dumps(
            {"password": "pw", "session_datetime": session_datetime, **extra_fields}
        )

    users = [
        (
            "tester",
            make_user_json(
                "2025-03-30 23:30:00", inventory=["relic", None, "sword"], guild="owls"
            ),
        ),
        ("ann", make_user_json("2025-03-30 22:00:00", inventory="sword", guild=7)),
        ("Ann", make_user_json("2025-03-30 21:59:59", inventory=None)),
        ("ann ", make_user_json("2025-04-02 00:00:01", inventory=[])),
        ("", make_user_json(None)),
        ("12345", '{"password": "pw", "session_da'),
        ("day old", make_user_json("2025-03-29 23:00:00")),
        ("no such day", make_user_json("2025-02-30 10:00:00")),
        ("iso", make_user_json("2025-03-30T23:00:00")),
        ("listed", "[]"),
        ("reopened", '],"values":[{"guild":"g"}'),
    ]
    sessions = [*zip(SESSION_IDS[:7], NAMES), ("second", "ann"), ("wraps", "day old")]
    return users, sessions


def store_entries():
    """Return user and session entries that share a keyspace and are hard to tell apart."""
    user_info = {
        "password": "pw",
        "session_datetime": "2025-03-30 10:00:00",
        "inventory": ["a", None],
    }
    valid_json = json.dumps(user_info)
    users = [
        ("007", valid_json),
        ("8", '{"password": 0}'),
        ("9\n", valid_json),
        ("٩", valid_json),
        ("+1", "{"),
    ]
    sessions = [
        ("10", "007"),
        ("11", "10"),
        ("12", "+1"),
        ("13", valid_json[:30]),
        ("14", " 007"),
    ]
    return [*users, *sessions, ("15", '{"password": "pw", "password": null}')]


def access_log():
    """Return access log rows with valid and malformed lines."""
    valid_line = '192.0.2.1 - - [29/Mar/2025 10:00:00] "GET /login?password=made-up HTTP/1.1" 200 -'
    replacements = [
        *[
            ("", ""),
            ("", ""),
            ("200", "404"),
            ("200", "503"),
            ("192.0.2.1", "2001:db8::1"),
        ],
        *[
            ("29/Mar", "30/Feb"),
            ("Mar", "mar"),
            ("Mar", "Xyz"),
            ("10:00:00", "24:00:00"),
        ],
        *[
            ("?", "?username=ann&"),
            ("?", "?username=ann+&password=%70w&"),
            ("?p", "?username=&"),
        ],
        *[("GET", "get"), (" 200 -", " 200 - "), (" 200 -", " 200 -\n"), ("] ", "]  ")],
    ]
    lines = [None, "", valid_line[:70], valid_line * 2, " * Restarting"]
    lines += [valid_line.replace(old, new) for old, new in replacements]
    return [(FIRST_ID + i, "api-test", line) for i, line in enumerate(lines)]


def _biased_choice(rng, default, alternatives, probability=0.88):
    return default if rng.random() < probability else rng.choice(alternatives)


def _random_player(rng):
    return _biased_choice(rng, 0, range(len(NAMES)), 0.3)


def _generate_time_offsets(rng, count):
    seconds = 0.0
    for _ in range(count):
        seconds += _biased_choice(
            rng, rng.choice(_GAP_SECONDS), _LONG_GAP_SECONDS, 0.96
        )
        yield seconds


def _random_url(rng, username):
    credentials = f"?username={quote_plus(username)}&password={_biased_choice(rng, 'pw', ['', 'p'], 0.7)}"
    weights = {
        f"/signup{credentials}": 1,
        f"/login{credentials}": 3,
        f"/buy/{rng.choice(ITEMS)}": 8,
        f"/join_guild/{quote(rng.choice(GUILDS))}": 5,
        rng.choice(EDGE_CASE_URLS): 3,
        "/": 1,
    }
    return rng.choices(list(weights), weights.values())[0]


def _random_event(rng, player_index, inventories):
    username = NAMES[player_index]
    event_type = rng.choice(
        ["buy_item"] * 5 + ["join_guild"] * 3 + ["login", "default"]
    )
    event = {
        "event_type": event_type,
        "Host": "play.example",
        "Cookie": f"session_id=s{player_index}",
    }
    if event_type == "buy_item":
        inventories[username] = [*inventories[username], rng.choice(ITEMS)]
        event |= {
            "username": username,
            "item_type": inventories[username][-1],
            "item_quality": "common",
        }
        event["inventory"] = inventories[username]
    elif event_type == "join_guild":
        event |= {"username": username, "guild_name": rng.choice(GUILDS)}
    elif event_type == "login":
        event["user_info"] = {"password": "pw", "inventory": inventories[username]}
    return event
