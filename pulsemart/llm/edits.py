"""Edit distance by bit-parallel dynamic programming on Python's long integers."""

from __future__ import annotations


def letters(pattern: bytes) -> dict[int, int]:
    """The places of each byte in a pattern, as bits."""
    places: dict[int, int] = {}
    for i, x in enumerate(pattern):
        places[x] = places.get(x, 0) | 1 << i
    return places


def prefix_distance(
    pattern: bytes, text: bytes, places: dict[int, int] | None = None, anywhere: bool = False, most: int | None = None
) -> tuple[int, int]:
    """The least edits between the pattern and any prefix of the text, and the shortest such prefix.

    anywhere: compare with any stretch of the text instead, and return where the first such stretch ends.
    most: stop as soon as the rest of the text can't bring the edits down to so many; the result is then above it.
    """
    places = letters(pattern) if places is None else places
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) >> 1
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    most = len(pattern) if most is None else most
    hopeless = len(text) + most  # a letter saves one edit at most
    for i, x in enumerate(text, 1):
        match = places.get(x, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | (not anywhere), fall << 1
        up, down = full & (fall | ~(diagonal | rise)), rise & diagonal & full
        if distance < best:
            best, end = distance, i
        elif distance + i > hopeless and best > most:
            break
    return best, end


def within(a: bytes, b: bytes, most: int) -> bool:
    """Whether two strings are at most so many edits apart. Only a band of the table that wide is kept."""
    if abs(len(a) - len(b)) > most:
        return False
    if a == b:
        return True
    if min(len(a), len(b)) <= 2 * most:  # the band needs some length; an equal start adds no edits
        a, b = bytes(2 * most + 1) + a, bytes(2 * most + 1) + b
    width, places, distance = 2 * most + 1, {}, most
    band = (1 << width) - 1
    for i in range(min(most, len(a))):
        places[a[i]] = places.get(a[i], 0) | 1 << (most + i + 1)
    # Bit j of the band stands for a's place i - most + j while b's place i is read.
    up, down = band & ~((1 << most) - 1), 0
    top = 1 << (width - 1)
    below = top >> 1
    for i, x in enumerate(b):
        for key in list(places):
            places[key] >>= 1
            if not places[key]:
                del places[key]
        if i + most < len(a):
            places[a[i + most]] = places.get(a[i + most], 0) | top
        match = places.get(x, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (band & ~(diagonal | up)), up & diagonal
        if i < len(a) - most:  # the distance runs down the band's edge, then along a's last place
            distance += not diagonal & top
        else:
            distance += bool(rise & below) - bool(fall & below)
            below >>= 1
        moved = diagonal >> 1
        up, down = band & (fall | ~(moved | rise)), rise & moved
        if distance > 3 * most + 1:
            return False
    return distance <= most
