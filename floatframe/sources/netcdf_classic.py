"""Encode and decode the subset of classic NetCDF used by profile files, following the published specification."""

from __future__ import annotations

import io
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np

# NetCDF type codes, and the tags that prefix the three kinds of header list.
_TYPES = {
    code: np.dtype(name)
    for code, name in enumerate([">i1", "S1", ">i2", ">i4", ">f4", ">f8"], start=1)
}
_DIMENSIONS, _VARIABLES, _ATTRIBUTES = 10, 11, 12

Attributes = dict[str, Any]


class Variable(NamedTuple):
    dimensions: tuple[str, ...]
    values: np.ndarray
    attributes: Attributes


class ChunkedVariable(NamedTuple):
    """A variable whose values are generated lazily at write time, as consecutive chunks in ``pieces``."""

    dimensions: dict[str, int]
    dtype: np.dtype
    pieces: Iterable[np.ndarray]
    attributes: Attributes


def _pack_ints(*numbers: int) -> bytes:
    return struct.pack(f">{len(numbers)}i", *numbers)


def _pad_to_alignment(data: bytes) -> bytes:
    return data + b"\0" * (-len(data) % 4)


def _encode_named_list(tag: int, entries: dict[str, bytes]) -> bytes:
    body = b"".join(
        _pack_ints(len(name)) + _pad_to_alignment(name.encode("ascii")) + entry
        for name, entry in entries.items()
    )
    return _pack_ints(tag if entries else 0, len(entries)) + body


def _get_type_code(dtype: np.dtype) -> int:
    (code,) = [
        code
        for code, netcdf_dtype in _TYPES.items()
        if netcdf_dtype == dtype.newbyteorder(">")
    ]
    return code


def _encode_values(values: str | np.ndarray) -> tuple[int, int, bytes]:
    """Return the type code, element count and padded big-endian bytes of ``values``."""
    array = (
        np.frombuffer(values.encode(), "S1")
        if isinstance(values, str)
        else np.atleast_1d(values)
    )
    code = _get_type_code(array.dtype)
    return code, array.size, _pad_to_alignment(array.astype(_TYPES[code]).tobytes())


def _encode_attributes(attributes: Attributes) -> bytes:
    encoded = {name: _encode_values(value) for name, value in attributes.items()}
    return _encode_named_list(
        _ATTRIBUTES,
        {
            name: _pack_ints(code, size) + data
            for name, (code, size, data) in encoded.items()
        },
    )


def _to_chunked_variable(variable: Variable | ChunkedVariable) -> ChunkedVariable:
    if isinstance(variable, ChunkedVariable):
        return variable
    dimensions, values, attributes = variable
    return ChunkedVariable(
        dict(zip(dimensions, values.shape)), values.dtype, [values], attributes
    )


def encode(variables: dict[str, Variable], attributes: Attributes) -> bytes:
    """Encode a classic NetCDF file. It must be under 2 GB and have fixed, non-zero dimensions."""
    return b"".join(encode_chunks(variables, attributes))


def encode_chunks(
    variables: dict[str, Variable | ChunkedVariable], attributes: Attributes
) -> Iterator[bytes]:
    """Yield the same bytes as ``encode`` in chunks, without holding the whole file in memory."""
    chunked_variables = {
        name: _to_chunked_variable(variable) for name, variable in variables.items()
    }
    dim_sizes = {
        name: size
        for variable in chunked_variables.values()
        for name, size in variable.dimensions.items()
    }

    def get_byte_size(name: str) -> int:
        return (
            math.prod(dim_sizes[dimension] for dimension in variables[name].dimensions)
            * chunked_variables[name].dtype.itemsize
        )

    def encode_header(offset: int) -> bytes:
        entries = {}
        for name, variable in variables.items():
            code, size = (
                _get_type_code(chunked_variables[name].dtype),
                get_byte_size(name) + -get_byte_size(name) % 4,
            )
            shape = _pack_ints(
                len(variable.dimensions),
                *map(list(dim_sizes).index, variable.dimensions),
            )
            entries[name] = (
                shape
                + _encode_attributes(variable.attributes)
                + _pack_ints(code, size, offset)
            )
            offset += size
        dimensions = _encode_named_list(
            _DIMENSIONS, {name: _pack_ints(size) for name, size in dim_sizes.items()}
        )
        return (
            b"CDF\x01"
            + _pack_ints(0)
            + dimensions
            + _encode_attributes(attributes)
            + _encode_named_list(_VARIABLES, entries)
        )

    yield encode_header(len(encode_header(0)))
    for name, variable in chunked_variables.items():
        for chunk in variable.pieces:
            yield chunk.astype(variable.dtype.newbyteorder(">")).tobytes()
        yield b"\0" * (-get_byte_size(name) % 4)


def decode(content: bytes) -> dict[str, Variable]:
    """Decode the variables of a classic or 64-bit-offset file. Raise ValueError for other formats or corrupt files."""
    if content[:4] not in (b"CDF\x01", b"CDF\x02"):
        raise ValueError("not a classic NetCDF file")
    try:
        return _decode(content)
    except (struct.error, LookupError, TypeError, ValueError, OverflowError) as error:
        raise ValueError(f"damaged NetCDF file: {error}") from error


def _decode(content: bytes) -> dict[str, Variable]:
    stream = io.BytesIO(content)
    offset_format = ">I" if stream.read(4) == b"CDF\x01" else ">Q"

    def read_int(fmt: str = ">I") -> int:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))[0]

    def read_padded_bytes(size: int) -> bytes:
        return stream.read(size + -size % 4)[:size]

    def read_named_list(read_entry: Callable[[], Any]) -> dict[str, Any]:
        _tag, length = read_int(), read_int()
        return {
            read_padded_bytes(read_int()).decode(): read_entry() for _ in range(length)
        }

    def read_attribute() -> str | np.ndarray:
        dtype = _TYPES[read_int()]
        data = read_padded_bytes(read_int() * dtype.itemsize)
        return (
            data.decode(errors="replace")
            if dtype.kind == "S"
            else np.frombuffer(data, dtype)
        )

    def read_variable_header() -> tuple:
        dim_names = tuple(list(dimensions)[read_int()] for _ in range(read_int()))
        return (
            dim_names,
            read_named_list(read_attribute),
            _TYPES[read_int()],
            read_int(),
            read_int(offset_format),
        )

    num_records = read_int()
    dimensions = read_named_list(read_int)
    _global_attributes = read_named_list(read_attribute)
    variable_headers = read_named_list(read_variable_header)

    # Variables along the unlimited dimension (declared with length 0) are interleaved, one record at a time.
    record_variable_sizes = {
        name: size
        for name, (dim_names, _, _, size, _) in variable_headers.items()
        if dim_names and not dimensions[dim_names[0]]
    }
    variables = {}
    for name, (dim_names, attributes, dtype, _, offset) in variable_headers.items():
        shape = [dimensions[dimension] or num_records for dimension in dim_names]
        strides = [
            math.prod(shape[axis + 1 :]) * dtype.itemsize for axis in range(len(shape))
        ]
        if name in record_variable_sizes and len(record_variable_sizes) > 1:
            strides[0] = sum(record_variable_sizes.values())
        values = (
            np.ndarray(shape, dtype, content, offset, strides)
            if all(shape)
            else np.empty(shape, dtype)
        )
        variables[name] = Variable(dim_names, values, attributes)
    return variables
