-- The billed worker types.
SELECT billed_type, dpus::DOUBLE AS dpu_per_worker, memory_gb, vcpus
FROM (VALUES ('G.025X', 0.25, 2, 2), ('G.1X', 1, 16, 4), ('G.2X', 2, 32, 8), ('Z.2X', 2, 64, 8))
    sizes(billed_type, dpus, memory_gb, vcpus)
