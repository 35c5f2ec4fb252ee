"""A small data set that is dense in the cases that real traffic holds only rarely.

All ids, texts and corrupt records are made up for the tests. Few users and few distinct instants
make ties and exact boundaries common, and one pair holds a third of the messages and of the blocks.
"""

import json
import random
from datetime import timedelta

from chatwarden.operators.changelog import HOT_KEY_THRESHOLD
from tests.support.tables import at, order_id, make_log_record, write_dataset

USERS = [
    "ann",
    "Ann",
    "bob",
    "bob ",
    "cy",
    "dee",
    "eve",
    "юля",
    "a:b",
    "b:c",
    "a",
    "c",
    "null",
    "",
]
WORD_LIST_ENTRIES = [
    "bad",
    "BAD",
    "bad word",
    "word up",
    "up bad",
    "x *** y",
    "c++",
    "спам",
    "",
    " up",
    "🦂",
]
WORD_LIST_ENTRIES += ["straße", "𐐨𐐯", "rotten", "a.b", "-"]
WORDS = [
    "bad",
    "Bad",
    "word",
    "up",
    "x",
    "y",
    "c++",
    "СПАМ",
    "cпaм",
    "b_aad",
    "r0tten",
    "roten",
]
WORDS += [
    "STRAẞE",
    "STRASSE",
    "𐐀𐐯",
    "a🦂b",
    "a.b",
    "***",
    "fine",
    "day",
    "rotten",
    "ΦΙΣ",
]
BULK_MESSAGE_TEXTS = [
    "one two three four five",
    "One, two three four five!",
    "bad word up and away we go",
]
FLAGS = ["true"] * 6 + ["false", "false", None, "TRUE", " true"]
INVALID_PAYLOADS = [
    None,
    "null",
    " null\n",
    "",
    "[]",
    '"x"',
    "{",
    '{"id":"a",}',
    '{"id":"a"} x',
    "{'id':1}",
]
INVALID_PAYLOADS += [
    '{"id":"a","id":"a"}',
    '{"id":{}}',
    '{"text":[],"username":[]}',
    "{}",
    '{"id":1.50}',
]
INVALID_PAYLOADS += [
    '{"timestamp":"soon","createdAt":"2026-03-02T08:00:00"}',
    '{"text":true,"ID":[]}',
]

# Two overlapping phrases end up banned, one of them by a late record that overrules a newer one.
LAST_WORD_CHANGES = [
    ("bad", "false", at(days=20)),
    ("BAD", None, at(days=20)),
    ("bad word", "true", at(days=20)),
    ("word up", "false", at(days=25)),
    ("word up", "true", at(days=10)),
]

HOT_SENDER, HOT_RECIPIENT = "bot", "desk"
_TIME_STEPS_MICROS = [0, 0, 1, 10**6, 600 * 10**6, 1800 * 10**6, 86_400 * 10**6]


class _EdgeCaseGenerator(random.Random):
    def stamp(self):
        micros = sum(
            self.choice([-1, 1]) * self.choice(_TIME_STEPS_MICROS) for _ in range(3)
        )
        return at(days=self.choice([0, 7, 14, 21]), microseconds=micros)

    def pair(self):
        if self.random() < 0.35:
            return HOT_SENDER, HOT_RECIPIENT
        return self.choices([*USERS, None], k=2)

    def text(self):
        words = self.choices(WORDS, k=self.randrange(7))
        written = "".join(
            word + self.choice([" "] * 5 + ["", "-", '"\n']) for word in words
        )
        return self.choice([written] * 5 + [*BULK_MESSAGE_TEXTS, "x bad y", None])

    def positions(self, count):
        position = self.choice([0, 2**31 - 20])
        for _ in range(count):
            yield position
            position += self.choice([1] * 8 + [2, 20_000, 2**35])

    def time_member(self):
        stamp = self.stamp()
        seconds = f"{int(stamp.timestamp())}.{stamp.microsecond:06}999"
        shifted = f'"{stamp + timedelta(hours=3):%Y-%m-%dT%H:%M:%S.%f}+03:00"'
        in_utc = f'"{stamp.isoformat()}"'
        return self.choice([in_utc, shifted, seconds, f'"{seconds}"', "null", "0"])

    def value(self, members, time_member):
        body = json.dumps(members, ensure_ascii=self.random() < 0.5)
        return f'{body[:-1]}, "{time_member}": {self.time_member()}}}'

    def message_log(self):
        for place, offset in enumerate(self.positions(400)):
            sender, recipient = self.pair()
            text = self.text() if place > 50 else self.text() or ""
            members = {"senderId": sender, "recipientId": recipient, "text": text}
            members["id"] = self.choice(
                [None, 7, *(f"m{number}" for number in range(20))]
            )
            value = self.value(members, "timestamp")
            if place > 50 and self.random() < 0.2:
                value = self.choice(INVALID_PAYLOADS)
            yield make_log_record(
                offset, self.choice([sender, None]), value, self.stamp()
            )

    def chat_messages(self):
        for number in self.positions(900):
            sent_at = self.choice([self.stamp(), None])
            yield number, f"m{number % 50}", *self.pair(), self.text(), sent_at, self.stamp()

    def block_log(self):
        for offset in self.positions(4 * HOT_KEY_THRESHOLD):
            sender, recipient = self.pair()
            key = self.choice([f"{recipient}:{sender}"] * 20 + [None, sender])
            # Most keys get few records, so that they stay on or off for long.
            if sender != HOT_SENDER and self.random() < 0.8:
                key = f"{key}{offset}"
            yield make_log_record(offset, key, self.choice(FLAGS), self.stamp())

    def word_log(self):
        for offset in self.positions(70):
            yield make_log_record(
                offset,
                self.choice([*WORD_LIST_ENTRIES, None]),
                self.choice(FLAGS),
                self.stamp(),
            )

    def order(self):
        proper = order_id(self.choice([0, self.randrange(60), self.randrange(60)]))
        identity = self.choice(
            [proper] * 6 + [proper.upper(), proper + "\n", proper[1:], None]
        )
        return identity, self.choice(["guest"] * 8 + ['q"\\\t\x1f', "", "null", None])

    def order_log(self):
        for partition in (0, 1, 7):
            for offset in self.positions(57):
                identity, username = self.order()
                value = self.value({"id": identity, "username": username}, "createdAt")
                value = self.choice([value] * 5 + [self.choice(INVALID_PAYLOADS)])
                yield make_log_record(offset, identity, value, self.stamp(), partition)

    def order_commits(self, order_log):
        for number in range(60):
            offset, partition, *_ = self.choice(order_log)
            group = (
                "single_reader"
                if partition == 7
                else self.choice(["single_reader", "other"])
            )
            yield number, group, partition, offset + self.randrange(3), self.stamp()


def _partially_sort_timestamps(log, generator):
    """Restamp a rule log so that only some records are late, and keys therefore flip often."""
    in_order = sorted(row[4] for row in log)
    return [
        row if generator.random() < 0.02 else (*row[:4], stamp)
        for row, stamp in zip(log, in_order, strict=True)
    ]


def write_edge_case_dataset(root, seed=0):
    generator = _EdgeCaseGenerator(seed)
    messages = list(generator.chat_messages())
    order_log = list(generator.order_log())
    drafts = [
        (
            number,
            generator.choice([*WORD_LIST_ENTRIES, *WORDS, None]),
            generator.choice(FLAGS),
        )
        for number in range(25)
    ]
    reviews = [
        (
            number,
            generator.choice(messages)[0],
            generator.choice([0, 1, None]),
            generator.stamp(),
        )
        for number in range(500)
    ]
    commits = list(generator.order_commits(order_log))
    word_log = _partially_sort_timestamps(list(generator.word_log()), generator)
    word_log += [
        make_log_record(2**50 + place, *change)
        for place, change in enumerate(LAST_WORD_CHANGES)
    ]
    return write_dataset(
        root,
        message_log=list(generator.message_log()),
        chat_messages=generator.sample(messages, len(messages)),
        block_log=_partially_sort_timestamps(list(generator.block_log()), generator),
        word_log=word_log,
        word_drafts=drafts + drafts[:5],
        message_reviews=reviews + reviews[:20] + [(9_999, -1, 1, at())],
        order_outbox=[(*generator.order(), generator.stamp()) for _ in range(90)] * 2,
        order_log=generator.sample(order_log, len(order_log)),
        order_commits=commits + commits[:5],
    )
